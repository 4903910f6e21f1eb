SELECT query_id, seq, id, commit_ts, if(op = 'delete', 'deleted', 'unmatched') AS reason,
       lag(customer_id) OVER steps AS customer_id, lag(amount) OVER steps AS amount,
       lag(status) OVER steps AS status, lag(updated_at) OVER steps AS updated_at
FROM {{query_verdicts}}
WHERE seen
WINDOW steps AS (PARTITION BY query_id, id ORDER BY seq)
QUALIFY lag(inside) OVER steps AND NOT inside
