WITH windows AS (
    SELECT approach, window_start, count(*) AS timed_events, median(latency_ms) AS median_ms
    FROM {{labelled_events}} WHERE latency_ms IS NOT NULL GROUP BY ALL),
centred AS (SELECT *, median(median_ms) OVER (PARTITION BY approach) AS usual_ms FROM windows),
spread AS (
    SELECT *, median(abs(median_ms - usual_ms)) OVER (PARTITION BY approach) AS spread_ms
    FROM centred)
SELECT *, CASE WHEN median_ms - usual_ms > 5 * spread_ms + 0.000001 THEN 'high'
               WHEN usual_ms - median_ms > 5 * spread_ms + 0.000001 THEN 'low'
               ELSE 'normal' END AS verdict
FROM spread
