WITH facts AS (
    SELECT DISTINCT seq, customer_row.external_customer_id, customer_row.tier
    FROM row_changes WHERE table_name = 'public.customers' AND op != 'delete')
SELECT o.seq, o.id, customer_id, amount, if(f.seq IS NULL, s.tier, f.tier) AS tier,
       CASE WHEN f.seq IS NOT NULL THEN 'log' WHEN s.id IS NOT NULL THEN 'snapshot' ELSE 'none' END
           AS tier_source
FROM {{order_changes}} o
ASOF LEFT JOIN facts f ON f.external_customer_id = customer_id AND o.seq > f.seq
LEFT JOIN customer_snapshot s ON s.external_customer_id = customer_id
WHERE op != 'delete'
