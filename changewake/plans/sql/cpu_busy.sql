SELECT window_end, count(*) AS cpus, 100 - 100 * avg(idle_rate) AS busy_pct
FROM (SELECT window_end, host, labels, sum(increase) / 60 AS idle_rate
      FROM {{windowed_increases}}
      WHERE metric = 'node_cpu_seconds_total' AND mode = 'idle' GROUP BY ALL)
GROUP BY ALL
