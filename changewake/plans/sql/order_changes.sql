SELECT DISTINCT row_id AS id, seq, op, commit_ts, order_row.customer_id, order_row.amount,
       order_row.currency, order_row.status, order_row.created_at, order_row.updated_at
FROM row_changes
WHERE table_name = 'public.orders'
