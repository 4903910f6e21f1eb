-- Rounded latency figures per `name` of the outer query's table `measured`.
SELECT name, count(*) AS total_events, count(latency_ms) AS timed_events,
       round(avg(latency_ms)::DECIMAL(30, 6), 2)::DOUBLE AS avg_latency_ms,
       round(quantile_cont(latency_ms, 0.5)::DECIMAL(30, 6), 2)::DOUBLE AS p50_ms,
       round(quantile_cont(latency_ms, 0.95)::DECIMAL(30, 6), 2)::DOUBLE AS p95_ms,
       round(quantile_cont(latency_ms, 0.99)::DECIMAL(30, 6), 2)::DOUBLE AS p99_ms
FROM measured
GROUP BY name
