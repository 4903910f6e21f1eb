SELECT o.id, customer_id, amount, currency, status, c.id AS customer_row_id, email, full_name, tier
FROM {{current_orders}} o LEFT JOIN {{current_customers}} c ON external_customer_id = customer_id
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY c.id) = 1
