SELECT approach, count(*) AS rows_before,
       count(*) FILTER (approach != 'debezium') AS rows_after,
       max(observed_at) FILTER (approach != 'debezium') AS newest_observed_at
FROM benchmark_events
GROUP BY approach
