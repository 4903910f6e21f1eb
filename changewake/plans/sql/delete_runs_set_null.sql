SELECT id, r.run_id, e.run_id IS NOT NULL AND r.run_id IS NULL AS cleared, e.approach, observed_at
FROM benchmark_events e LEFT JOIN benchmark_runs r ON r.run_id = e.run_id AND stage != 'warm-up'
