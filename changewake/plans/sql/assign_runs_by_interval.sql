WITH assigned AS (
    SELECT e.id, coalesce(e.run_id, r.run_id) AS run_id,
           CASE WHEN e.run_id IS NOT NULL THEN 'stored' WHEN r.run_id IS NOT NULL THEN 'assigned'
                ELSE 'none' END AS origin
    FROM benchmark_events e
    LEFT JOIN benchmark_runs r ON r.approach = e.approach AND started_at <= observed_at
          AND observed_at < coalesce(ended_at, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY started_at DESC, r.run_id) = 1)
SELECT id, run_id, origin, stage FROM assigned LEFT JOIN benchmark_runs USING (run_id)
