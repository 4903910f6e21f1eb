SELECT query_id, currency, count(*) AS order_count, sum(amount)::DECIMAL(22, 2) AS total_amount
FROM (FROM {{query_verdicts}} QUALIFY step = max(step) OVER (PARTITION BY id))
WHERE inside
GROUP BY ALL
