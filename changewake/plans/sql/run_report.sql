SELECT r.run_id, r.approach, stage, started_at, ended_at, target_events, count(e.id) AS events,
       min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at,
       median(latency_ms) AS median_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
       if(ended_at > started_at,
          count(e.id) / ((epoch_us(ended_at) - epoch_us(started_at)) / 1e6), NULL)
           AS events_per_second,
       if(target_events > 0, 100 * count(e.id) / target_events, NULL) AS target_pct
FROM benchmark_runs r LEFT JOIN benchmark_events e ON e.run_id = r.run_id
GROUP BY r.run_id, r.approach, stage, started_at, ended_at, target_events
