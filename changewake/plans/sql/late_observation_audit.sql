WITH lateness AS (
    SELECT approach, greatest(0, max(epoch_us(observed_at))
               OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - epoch_us(observed_at)) AS micros
    FROM benchmark_events)
SELECT approach, allowed_seconds, count(*) AS events,
       count(*) FILTER (micros > allowed_seconds::BIGINT * 1000000) AS late_events,
       max(micros) / 1000 AS max_lateness_ms
FROM (SELECT *, unnest([1, 10, 60, 600, 3600]) AS allowed_seconds FROM lateness)
GROUP BY ALL
