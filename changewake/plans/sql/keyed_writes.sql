SELECT *, id::VARCHAR AS source_event_id, date_trunc('millisecond', commit_ts) AS commit_ms
FROM {{order_changes}}
WHERE op != 'delete'
