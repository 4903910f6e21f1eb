WITH accepted AS (
    SELECT *, doc ->> 'source_commit_ts' AS time_text
    FROM (SELECT *, try_cast(body AS JSON) AS doc FROM webhook_requests)
    WHERE endpoint IN ('/events', '/filtered-events')
      AND json_type(doc, '$.event_id') = 'VARCHAR'
      AND coalesce(json_type(doc, '$.source_commit_ts'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(doc, '$.operation'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(doc, '$.query_id'), 'NULL') IN ('VARCHAR', 'NULL')
      AND (coalesce(json_type(doc, '$.payload_bytes'), 'NULL') = 'NULL'
           OR json_type(doc, '$.payload_bytes') IN ('BIGINT', 'UBIGINT')
              AND try_cast(doc ->> 'payload_bytes' AS INT) IS NOT NULL))
SELECT request_id, 'drasi' AS approach, doc ->> 'event_id' AS source_event_id,
       commit_ts AS source_commit_ts, received_at AS observed_at,
       (epoch_us(received_at) - epoch_us(commit_ts)) / 1000 AS latency_ms,
       try_cast(doc ->> 'payload_bytes' AS INT) AS payload_bytes, doc ->> 'operation' AS operation,
       if(endpoint = '/events', 'drasi sink webhook',
          'drasi filtered [' || coalesce(nullif(doc ->> 'query_id', ''), 'filtered') || ']')
              AS notes
FROM (SELECT *, {{time_of_text}} AS commit_ts FROM accepted)
