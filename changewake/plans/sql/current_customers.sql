SELECT id, external_customer_id, email, full_name, tier, created_at, updated_at, seq AS last_seq
FROM (SELECT row_id AS id, seq, op, customer_row.* FROM row_changes
      WHERE table_name = 'public.customers'
      UNION ALL BY NAME SELECT *, 'r' AS op FROM customer_snapshot)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST) = 1 AND op != 'delete'
