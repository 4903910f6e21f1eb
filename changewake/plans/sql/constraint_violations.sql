WITH orders AS (FROM {{order_changes}} WHERE op != 'delete'),
customers AS (
    SELECT DISTINCT seq, row_id AS id, customer_row.*
    FROM row_changes WHERE table_name = 'public.customers' AND op != 'delete'),
fields AS (
    SELECT seq, 'public.orders' AS table_name, id,
           unnest(['customer_id', 'amount', 'currency', 'status', 'created_at', 'updated_at'])
               AS name,
           unnest([customer_id, amount::VARCHAR, currency, status, created_at::VARCHAR,
                   updated_at::VARCHAR]) AS text
    FROM orders
    UNION ALL
    SELECT seq, 'public.customers', id,
           unnest(['external_customer_id', 'email', 'full_name', 'tier', 'created_at',
                   'updated_at']),
           unnest([external_customer_id, email, full_name, tier, created_at::VARCHAR,
                   updated_at::VARCHAR])
    FROM customers)
SELECT seq, name AS column_name, table_name, id AS row_id,
       CASE WHEN text IS NULL THEN 'not_null'
            WHEN name = 'amount' AND try_cast(text AS DOUBLE) <= 0 THEN 'positive'
            WHEN name = 'status' AND text NOT IN ('NEW', 'PAID', 'SHIPPED', 'CANCELLED')
              OR name = 'tier' AND text NOT IN ('STANDARD', 'PREMIUM', 'VIP') THEN 'domain'
       END AS rule_name
FROM fields
WHERE rule_name IS NOT NULL
