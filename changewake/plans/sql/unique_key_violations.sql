WITH customers AS (
    SELECT DISTINCT seq, row_id AS id, customer_row.external_customer_id, customer_row.email
    FROM row_changes WHERE table_name = 'public.customers' AND op = 'insert'
    UNION ALL SELECT NULL, id, external_customer_id, email FROM customer_snapshot),
pooled (key_name, key_value, seq) AS (
    SELECT 'orders.id', id::VARCHAR, seq FROM {{order_changes}} WHERE op = 'insert'
    UNION ALL SELECT 'orders.id', id::VARCHAR, NULL FROM order_snapshot
    UNION ALL SELECT 'customers.id', id::VARCHAR, seq FROM customers
    UNION ALL SELECT 'customers.external_customer_id', external_customer_id, seq FROM customers
    UNION ALL SELECT 'customers.email', email, seq FROM customers)
SELECT key_name, key_value, count(*) AS occurrences, bool_or(seq IS NULL) AS in_snapshot
FROM pooled
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
