WITH runs AS (SELECT *, coalesce(ended_at, 'infinity') AS stopped_at FROM benchmark_runs),
steps AS (
    SELECT run_id, metric, mode, device, rise,
           (epoch_us(scraped_at) - epoch_us(previous_at)) / 1e6 AS elapsed
    FROM runs JOIN {{counter_steps}} ON previous_at >= started_at AND scraped_at < stopped_at
    WHERE rise >= 0)
SELECT run_id, approach, stage,
       (SELECT 100 * (1 - sum(rise) / sum(elapsed)) FROM steps
        WHERE steps.run_id = runs.run_id AND metric = 'node_cpu_seconds_total' AND mode = 'idle')
           AS cpu_busy_pct,
       (SELECT sum(rise) FROM steps
        WHERE steps.run_id = runs.run_id AND device IS DISTINCT FROM 'lo'
          AND metric IN ('node_network_receive_bytes_total', 'node_network_transmit_bytes_total'))
           AS network_bytes,
       (SELECT max(retained_bytes) FROM {{slot_polls}}
        WHERE slot_name = approach || '_slot' AND taken_at >= started_at AND taken_at < stopped_at)
           AS max_retained_bytes
FROM runs
