WITH verdicts AS (
    SELECT 'foreign-orders' AS query_id, seq, id, updated_at,
           op != 'delete' AND currency != 'USD' AND status != 'CANCELLED' AS inside,
           currency, (amount * 100)::BIGINT AS cents
    FROM {{order_changes}}
    UNION ALL BY NAME
    SELECT 'review-orders' AS query_id, seq, id, updated_at, status,
           epoch_us(updated_at) - epoch_us(created_at) AS age_micros,
           op != 'delete' AND (amount < 50 OR age_micros > 3600000000) AS inside
    FROM {{order_changes}}
    WHERE commit_ts >= '2026-03-03 12:00:00+00')
SELECT query_id, seq, if(lag(inside) OVER steps, 'UPDATE', 'INSERT') AS operation,
       lead(seq) OVER steps IS NULL AS in_result,
       id, updated_at, currency, cents, status, age_micros
FROM verdicts
WINDOW steps AS (PARTITION BY query_id, id ORDER BY seq)
QUALIFY inside
