SELECT approach,
       (row_number() OVER (PARTITION BY approach ORDER BY observed_at DESC, id DESC))::INT AS rn,
       id, source_event_id, operation,
       round(latency_ms::DECIMAL(30, 6), 2)::DOUBLE AS latency_ms, notes
FROM benchmark_events
QUALIFY rn <= 5
