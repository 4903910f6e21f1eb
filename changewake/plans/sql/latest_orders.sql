SELECT id, customer_id, amount, status, created_at FROM {{current_orders}} ORDER BY id DESC LIMIT 10
