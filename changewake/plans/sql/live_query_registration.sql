SELECT query_id, seq,
       if(lag(inside) OVER (PARTITION BY query_id, id ORDER BY seq), 'updated', 'added') AS change,
       endpoint, id, customer_id, amount, status, updated_at
FROM {{query_verdicts}}
WHERE seen
QUALIFY inside
