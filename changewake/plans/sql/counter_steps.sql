SELECT *, lag(scraped_at) OVER series AS previous_at,
       sample_value - lag(sample_value) OVER series AS rise
FROM {{load_metric_samples}}
WINDOW series AS (PARTITION BY metric, host, labels ORDER BY scraped_at)
