SELECT query_id, seq, op, id, customer_id, amount, status, updated_at
FROM {{query_verdicts}}
WHERE inside AND seq IS NOT NULL
