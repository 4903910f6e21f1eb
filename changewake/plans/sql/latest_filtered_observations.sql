SELECT 'contains' AS list_name, (row_number() OVER (ORDER BY observed_at DESC, id DESC))::INT AS rn,
       id, source_event_id, operation, round(latency_ms::DECIMAL(30, 6), 2)::DOUBLE AS latency_ms,
       observed_at, notes
FROM benchmark_events WHERE contains(notes, 'filtered') QUALIFY rn <= 10
UNION ALL
SELECT 'prefix', (row_number() OVER (ORDER BY observed_at DESC, id DESC))::INT AS rn,
       id, source_event_id, operation, latency_ms, observed_at, notes
FROM benchmark_events WHERE starts_with(notes, 'drasi filtered') QUALIFY rn <= 20
