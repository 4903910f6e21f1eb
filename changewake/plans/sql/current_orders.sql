SELECT id, customer_id, amount, currency, status, created_at, updated_at, seq AS last_seq
FROM (FROM {{order_changes}} UNION ALL BY NAME SELECT *, 'r' AS op FROM order_snapshot)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST) = 1 AND op != 'delete'
