SELECT count(*) FILTER (amount >= 500 AND status IN ('PAID', 'SHIPPED')) AS high_value_count,
       count(*) AS total_orders,
       ((2000 * high_value_count + total_orders) // (2 * greatest(total_orders, 1)) * 0.1)
           ::DECIMAL(4, 1) AS pct
FROM {{current_orders}}
