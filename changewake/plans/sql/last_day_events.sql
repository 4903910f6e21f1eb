SELECT * EXCLUDE (run_id, window_start)
FROM {{labelled_events}}
WHERE observed_at > (SELECT max(observed_at) FROM benchmark_events) - INTERVAL 24 HOUR
