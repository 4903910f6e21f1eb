WITH measured AS (
    SELECT label AS name, latency_ms FROM {{labelled_events}} WHERE approach = 'drasi')
SELECT name AS label, total_events AS events, avg_latency_ms, p50_ms, p95_ms
FROM {{rounded_latencies}}
