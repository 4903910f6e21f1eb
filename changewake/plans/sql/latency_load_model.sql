WITH windows AS (
    SELECT approach, count(*) / 5 AS x, median(latency_ms) AS m
    FROM {{labelled_events}} GROUP BY approach, window_start)
SELECT approach, count(*) AS window_count,
       if(count(DISTINCT x) > 1, regr_intercept(m, x), NULL) AS intercept_ms,
       if(count(DISTINCT x) > 1, regr_slope(m, x), NULL) AS slope,
       if(count(DISTINCT x) > 1 AND count(DISTINCT m) > 1, corr(m, x) ** 2, NULL) AS r_squared
FROM windows
WHERE m > 0 AND m <= 1000
GROUP BY approach
