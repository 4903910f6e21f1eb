WITH changes AS (
    SELECT *, min(seq) FILTER (commit_ts >= '2026-03-03 12:00:00+00') OVER () AS switch
    FROM {{order_changes}}),
verdicts AS (
    SELECT *, 'cancelled-orders' AS query_id, 1 AS version, status = 'CANCELLED' AS passes
    FROM changes
    UNION ALL
    SELECT *, 'high-value-orders', if(seq >= switch, 2, 1),
           if(seq >= switch, amount >= 200 AND status = 'PAID',
              amount >= 500 AND status IN ('PAID', 'SHIPPED'))
    FROM changes),
matches AS (
    SELECT *, lag(passes AND op != 'delete') OVER steps AS was_inside,
           lead(seq) OVER steps IS NULL AS is_last
    FROM verdicts
    WINDOW steps AS (PARTITION BY query_id, version, id ORDER BY seq)
    QUALIFY passes AND op != 'delete')
SELECT query_id, version, seq, if(was_inside, 'updated', 'added') AS change,
       id, customer_id, amount, status, updated_at
FROM matches
UNION ALL
SELECT query_id, version, seq, 'withdrawn', id, customer_id, amount, status, updated_at
FROM matches
WHERE is_last AND query_id = 'high-value-orders' AND version = 1 AND switch IS NOT NULL
