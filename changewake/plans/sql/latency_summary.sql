WITH measured AS (
    SELECT approach AS name, latency_ms FROM benchmark_events WHERE latency_ms IS NOT NULL)
SELECT name AS approach, total_events, avg_latency_ms,
       p50_ms AS p50_latency_ms, p95_ms AS p95_latency_ms, p99_ms AS p99_latency_ms
FROM {{rounded_latencies}}
