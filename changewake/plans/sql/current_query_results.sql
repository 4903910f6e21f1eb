SELECT query_id, id, customer_id, amount, status, updated_at
FROM {{query_verdicts}}
WHERE seen
QUALIFY seq = max(seq) OVER (PARTITION BY query_id, id) AND inside
