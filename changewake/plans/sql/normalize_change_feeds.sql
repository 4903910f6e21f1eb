WITH changes AS (
    SELECT 'wal' AS feed, lsn, ordinal::INT AS ordinal, kind AS op, id, commit_ts, customer_id,
           try_cast(amount AS DECIMAL(12, 2)) AS amount, currency, status
    FROM {{wal_changes}} WHERE kind IN ('insert', 'update', 'delete') AND id IS NOT NULL
    UNION ALL
    SELECT 'topic', lsn, 0, CASE op WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' ELSE 'insert' END,
           id, commit_ts, envelope ->> '$.after.customer_id', amount,
           envelope ->> '$.after.currency', envelope ->> '$.after.status'
    FROM {{topic_order_changes}})
SELECT DISTINCT feed, lsn, ordinal, op, id, commit_ts,
       if(op = 'delete', NULL, customer_id) AS customer_id,
       if(op = 'delete', NULL, amount) AS amount,
       if(op = 'delete', NULL, currency) AS currency, if(op = 'delete', NULL, status) AS status
FROM changes
