SELECT lsn, ordinal::INT AS ordinal, 'wal2json' AS approach,
       coalesce(id_text, 'unknown') AS source_event_id, commit_ts AS source_commit_ts,
       received_at AS observed_at,
       (epoch_us(received_at) - epoch_us(commit_ts)) / 1000 AS latency_ms,
       strlen(payload)::INT AS payload_bytes, coalesce(kind, 'unknown') AS operation,
       'custom logical consumer' || if(run_label != '', ' [' || run_label || ']', '') AS notes
FROM {{wal_changes}}
WHERE commit_ts IS NOT NULL
