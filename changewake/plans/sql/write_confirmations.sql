WITH due AS (SELECT *, unnest(['wal2json', 'debezium', 'drasi']) AS approach FROM {{keyed_writes}})
SELECT approach, seq, due.id, commit_ts, min(observed_at) AS first_observed_at
FROM due LEFT JOIN {{keyed_captures}} USING (approach, source_event_id, commit_ms)
GROUP BY ALL
