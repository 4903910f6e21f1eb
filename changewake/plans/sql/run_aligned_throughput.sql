WITH buckets AS (
    SELECT *, started_at + to_seconds(5 * bucket_no) AS bucket_start
    FROM (SELECT run_id, approach, started_at, ended_at,
                 unnest(range(ceil((epoch_us(ended_at) - epoch_us(started_at)) / 5e6)::BIGINT))
                     AS bucket_no
          FROM benchmark_runs WHERE ended_at > started_at))
SELECT b.run_id, bucket_no, bucket_start, count(e.id) AS events,
       (sum(count(e.id)) OVER (PARTITION BY b.run_id ORDER BY bucket_no))::BIGINT
           AS cumulative_events
FROM buckets b
LEFT JOIN benchmark_events e ON e.approach = b.approach AND observed_at >= bucket_start
      AND observed_at < least(bucket_start + INTERVAL 5 SECOND, ended_at)
GROUP BY b.run_id, bucket_no, bucket_start
