SELECT id, e.run_id, e.approach, observed_at,
       CASE WHEN r.run_id IS NULL THEN 'unknown_run'
            WHEN r.approach != e.approach THEN 'other_approach'
            WHEN observed_at < started_at OR observed_at >= ended_at THEN 'outside_run' END
                AS problem
FROM benchmark_events e LEFT JOIN benchmark_runs r ON r.run_id = e.run_id
WHERE e.run_id IS NOT NULL AND problem IS NOT NULL
