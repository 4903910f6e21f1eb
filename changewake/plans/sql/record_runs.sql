WITH placed AS (
    SELECT r.run_id, e.latency_ms
    FROM benchmark_events e
    JOIN benchmark_runs r ON r.approach = e.approach AND started_at <= observed_at
     AND observed_at < coalesce(ended_at, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY started_at DESC, r.run_id) = 1),
figures AS (
    SELECT run_id, count(*) AS observed, quantile_cont(latency_ms, 0.5) AS median_ms,
           quantile_cont(latency_ms, 0.95) AS p95_ms
    FROM placed
    GROUP BY run_id)
SELECT runs.*, coalesce(observed, 0) AS events, median_ms, p95_ms,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
       if(duration_seconds > 0, events / duration_seconds, NULL) AS events_per_second,
       (SELECT max(retained_bytes) FROM {{slot_polls}}
        WHERE slot_name = approach || '_slot' AND taken_at >= started_at
          AND taken_at < coalesce(ended_at, 'infinity')) AS max_retained_bytes
FROM benchmark_runs runs LEFT JOIN figures USING (run_id)
