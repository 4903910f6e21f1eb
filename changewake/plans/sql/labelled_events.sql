SELECT *, approach || CASE WHEN contains(notes, 'filtered') THEN '-filtered' ELSE '' END AS label,
       time_bucket(INTERVAL 5 SECOND, observed_at) AS window_start
FROM benchmark_events
