WITH measured AS (
    SELECT approach AS name, latency_ms FROM benchmark_events WHERE latency_ms IS NOT NULL)
SELECT 'latency' AS section, name AS subject, NULL::TIMESTAMPTZ AS bucket,
       unnest(['total_events', 'avg_ms', 'p50_ms', 'p95_ms', 'p99_ms']) AS measure,
       unnest([total_events, avg_latency_ms, p50_ms, p95_ms, p99_ms]) AS figure
FROM {{rounded_latencies}}
UNION ALL
(SELECT 'throughput', approach, time_bucket(INTERVAL 30 SECOND, observed_at) AS bucket, 'events',
        count(*)
 FROM benchmark_events GROUP BY ALL ORDER BY bucket DESC, approach LIMIT 30)
UNION ALL
SELECT 'slots', host || '/' || slot_name, NULL, 'bytes_behind', retained_bytes
FROM {{slot_polls}} WHERE is_latest
