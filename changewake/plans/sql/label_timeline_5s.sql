SELECT label, window_start, count(*) AS events, median(latency_ms) AS median_latency_ms
FROM {{labelled_events}}
GROUP BY ALL
