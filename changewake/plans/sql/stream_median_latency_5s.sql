SELECT label, window_start, count(*) AS timed_events, median(latency_ms) AS median_latency_ms
FROM {{labelled_events}}
WHERE latency_ms IS NOT NULL
GROUP BY ALL
