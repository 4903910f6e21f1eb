WITH feeds (feed, messages, bytes, changes) AS (
    SELECT 'wal_transactions', count(*), sum(strlen(payload)),
           (SELECT count(*) FROM {{wal_changes}})
    FROM wal_transactions
    UNION ALL
    SELECT 'topic_records', count(*), sum(strlen(record_value)), count(envelope)
    FROM {{topic_envelopes}}
    UNION ALL
    SELECT 'replication_frames', count(*), sum(octet_length(frame)),
           count(*) FILTER (left(hex(frame), 2) IN (hex('I'), hex('U'), hex('D')))
    FROM replication_frames
    UNION ALL
    SELECT 'webhook_requests', count(*), sum(strlen(body)),
           count(*) FILTER (json_type(try_cast(body AS JSON)) = 'OBJECT')
    FROM webhook_requests)
SELECT feed, messages, coalesce(bytes, 0)::BIGINT AS wire_bytes, changes,
       wire_bytes / nullif(changes, 0) AS bytes_per_change
FROM feeds
