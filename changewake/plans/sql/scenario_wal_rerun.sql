WITH measured AS (SELECT approach AS name, latency_ms FROM {{ingest_wal_transactions}})
SELECT name AS approach, coalesce(total_events, 0) AS total_events,
       avg_latency_ms, p50_ms, p95_ms, p99_ms,
       (SELECT count(*) FROM benchmark_events WHERE approach != 'wal2json') AS other_rows
FROM (SELECT 'wal2json' AS name) LEFT JOIN {{rounded_latencies}} USING (name)
