WITH polls AS (FROM {{slot_polls}} WHERE restart_lsn IS NOT NULL),
fitted AS (
    SELECT host, slot_name, newest.retained_bytes, count(*) AS points,
           CASE WHEN count(*) = 1 THEN NULL WHEN count(DISTINCT point.retained_bytes) = 1 THEN 0
                ELSE regr_slope(point.retained_bytes,
                                (epoch_us(point.taken_at) - epoch_us(newest.taken_at)) / 1e6)
           END AS bytes_per_second
    FROM polls newest JOIN polls point USING (host, slot_name)
    WHERE newest.is_latest AND point.taken_at >= newest.taken_at - INTERVAL 24 HOUR
    GROUP BY ALL)
SELECT *, CASE WHEN retained_bytes >= 2147483648 THEN 0
               WHEN bytes_per_second > 0 THEN (2147483648 - retained_bytes) / bytes_per_second
          END AS seconds_to_cap
FROM fitted
