SELECT id, row_number() OVER (PARTITION BY id ORDER BY seq NULLS FIRST) AS step, op, seq, commit_ts,
       customer_id, amount, currency, status, created_at, updated_at
FROM (FROM {{order_changes}} UNION ALL BY NAME SELECT *, 'r' AS op FROM order_snapshot)
