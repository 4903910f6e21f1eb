WITH lost AS (
    SELECT DISTINCT run_id, true AS was_lost
    FROM benchmark_runs JOIN slot_snapshots ON slot_name = approach || '_slot'
    WHERE restart_lsn IS NULL AND taken_at >= started_at
      AND taken_at < coalesce(ended_at, 'infinity'))
SELECT run_id, approach, stage, 100 * "matched" / nullif(expected, 0) AS captured_pct,
       coalesce(captured_pct >= 99, false) AS workload_captured,
       cpu_busy_pct IS NOT NULL AND network_bytes IS NOT NULL AS metrics_captured,
       coalesce(max_retained_bytes <= 2147483648 AND was_lost IS NULL, false) AS slot_healthy,
       workload_captured AND metrics_captured AND slot_healthy AS passed
FROM {{capture_completeness}} JOIN {{run_overhead_report}} USING (run_id, approach)
LEFT JOIN lost USING (run_id)
