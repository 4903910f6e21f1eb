SELECT 'vip-open-orders' AS query_id,
       json_object('id', o.id, 'external_customer_id', external_customer_id, 'status', status)
           ::VARCHAR AS result
FROM {{current_orders}} o JOIN {{current_customers}} ON external_customer_id = customer_id
WHERE tier = 'VIP' AND status IN ('NEW', 'PAID')
UNION ALL
SELECT 'repeat-cancellers', json_object('customer_id', customer_id, 'cancelled', count(*))::VARCHAR
FROM {{current_orders}}
WHERE status = 'CANCELLED'
GROUP BY customer_id
HAVING count(*) > 1
