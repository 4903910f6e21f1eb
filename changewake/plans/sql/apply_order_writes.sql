WITH writes AS (FROM {{order_changes}} WHERE status IN ('NEW', 'PAID', 'SHIPPED', 'CANCELLED')),
inserted AS (
    SELECT id, customer_id, amount, coalesce(currency, 'USD'), status,
           coalesce(created_at, commit_ts), coalesce(updated_at, commit_ts)
    FROM writes ANTI JOIN order_snapshot USING (id)
    WHERE op = 'insert' AND customer_id IS NOT NULL AND amount > 0
    QUALIFY seq = min(seq) OVER (PARTITION BY id)),
updated AS (FROM writes WHERE op = 'update' QUALIFY seq = max(seq) OVER (PARTITION BY id))
SELECT id, o.customer_id, o.amount, o.currency, coalesce(u.status, o.status) AS status,
       o.created_at, coalesce(u.commit_ts, o.updated_at) AS updated_at
FROM (FROM order_snapshot UNION ALL FROM inserted) o LEFT JOIN updated u USING (id)
