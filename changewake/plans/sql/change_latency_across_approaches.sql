WITH best AS (
    SELECT source_event_id, commit_ms, approach, min(latency_ms) AS ms
    FROM {{keyed_captures}}
    WHERE approach IN ('wal2json', 'debezium', 'drasi') AND latency_ms IS NOT NULL
      AND source_event_id != 'unknown' AND NOT is_delete
    GROUP BY ALL)
SELECT source_event_id, commit_ms, min(ms) FILTER (approach = 'wal2json') AS wal2json_ms,
       min(ms) FILTER (approach = 'debezium') AS debezium_ms,
       min(ms) FILTER (approach = 'drasi') AS drasi_ms, count(*)::INT AS approaches,
       first(approach ORDER BY ms, list_position(['wal2json', 'debezium', 'drasi'], approach))
           AS fastest,
       max(ms) - min(ms) AS spread_ms
FROM best
GROUP BY source_event_id, commit_ms
