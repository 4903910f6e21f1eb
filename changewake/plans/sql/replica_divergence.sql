WITH by_wal AS (
    SELECT id, if(kind = 'delete', '(deleted)', coalesce(status, '(null)')) AS state
    FROM {{wal_changes}} WHERE kind IN ('insert', 'update', 'delete') AND id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY lsn DESC, received_at DESC, ordinal DESC) = 1),
by_topic AS (
    SELECT id, if(op = 'd', '(deleted)', coalesce(envelope ->> '$.after.status', '(null)')) AS state
    FROM {{last_topic_changes}})
SELECT id, coalesce(by_wal.state, '(unseen)') AS wal_state,
       coalesce(by_topic.state, '(unseen)') AS topic_state
FROM by_wal FULL JOIN by_topic USING (id)
WHERE wal_state != topic_state
