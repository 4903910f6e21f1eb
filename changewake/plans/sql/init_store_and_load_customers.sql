WITH candidates AS (
    SELECT row_id AS id, seq, commit_ts, customer_row.*
    FROM row_changes WHERE table_name = 'public.customers' AND op = 'insert')
SELECT *, false AS added FROM customer_snapshot
UNION ALL
SELECT id, external_customer_id, email, full_name, coalesce(tier, 'STANDARD'),
       coalesce(created_at, commit_ts), coalesce(updated_at, commit_ts), true
FROM candidates ANTI JOIN customer_snapshot USING (external_customer_id)
WHERE external_customer_id IS NOT NULL AND email IS NOT NULL AND full_name IS NOT NULL
  AND (tier IS NULL OR tier IN ('STANDARD', 'PREMIUM', 'VIP'))
QUALIFY row_number() OVER (PARTITION BY external_customer_id ORDER BY seq) = 1
