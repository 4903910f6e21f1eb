WITH instants AS (SELECT DISTINCT window_start AS at_ts FROM {{labelled_events}}),
flying AS (
    SELECT approach, at_ts, count(*) AS in_flight
    FROM benchmark_events JOIN instants ON source_commit_ts <= at_ts AND at_ts < observed_at
    GROUP BY ALL)
SELECT approach, at_ts, coalesce(in_flight, 0) AS in_flight
FROM (SELECT unnest((SELECT list(DISTINCT approach) FROM benchmark_events)) AS approach, at_ts
      FROM instants)
LEFT JOIN flying USING (approach, at_ts)
