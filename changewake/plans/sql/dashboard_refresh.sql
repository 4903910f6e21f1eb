SELECT label, count(*) AS events, median(latency_ms) AS median_ms,
       quantile_cont(latency_ms, 0.95) AS p95_ms, avg(payload_bytes) AS avg_payload_bytes
FROM {{last_day_events}}
GROUP BY ROLLUP (label)
