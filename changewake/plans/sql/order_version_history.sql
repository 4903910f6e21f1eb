WITH states AS (
    SELECT id, seq, commit_ts AS since, op != 'delete' AS alive, customer_id, amount, currency,
           status
    FROM {{order_changes}}
    UNION ALL
    SELECT id, NULL, updated_at, true, customer_id, amount, currency, status FROM order_snapshot),
turns AS (
    SELECT *, if(alive, json_array(customer_id, amount, currency, status)::VARCHAR, '') AS content
    FROM states
    QUALIFY content != lag(content, 1, '') OVER (PARTITION BY id ORDER BY seq NULLS FIRST))
SELECT id, count(*) FILTER (alive) OVER history AS version_no, customer_id, amount, currency,
       status,
       since AS valid_from, lead(since) OVER history AS valid_to,
       seq AS from_seq, lead(seq) OVER history AS to_seq
FROM turns
WINDOW history AS (PARTITION BY id ORDER BY seq NULLS FIRST)
QUALIFY alive
