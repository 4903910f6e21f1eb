WITH measured AS (SELECT approach AS name, latency_ms FROM benchmark_events)
SELECT approach, unfiltered_events AS raw_events, filtered_events,
       counts.total_events AS total_captured,
       (SELECT round(avg(latency_ms)::DECIMAL(30, 6), 2)::DOUBLE FROM benchmark_events raw
        WHERE raw.approach = name AND NOT contains(notes, 'filtered')) AS avg_ms,
       p50_ms, p95_ms, p99_ms
FROM {{capture_counts}} counts JOIN {{rounded_latencies}} ON name = approach
