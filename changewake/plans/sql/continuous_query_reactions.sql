WITH verdicts AS (
    SELECT 'all-orders' AS query_id, '/events' AS endpoint, op != 'delete' AS inside, *
    FROM {{order_changes}}
    UNION ALL
    SELECT 'high-value-orders', '/filtered-events',
           op != 'delete' AND amount >= 500 AND status IN ('PAID', 'SHIPPED'), *
    FROM {{order_changes}})
SELECT query_id, seq, endpoint, id::VARCHAR AS event_id, updated_at AS source_commit_ts,
       if(lag(inside) OVER (PARTITION BY query_id, id ORDER BY seq), 'UPDATE', 'INSERT')
           AS operation
FROM verdicts
QUALIFY inside
