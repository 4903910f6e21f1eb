SELECT host, slot_name, min(taken_at) AS started_at, max(taken_at) AS last_seen_at,
       count(*) AS polls,
       arg_max_null(next_at, taken_at) AS recovered_at, max(retained_bytes) AS peak_retained_bytes
FROM (SELECT *, count(*) FILTER (active) OVER slot AS episode, lead(taken_at) OVER slot AS next_at
      FROM {{slot_polls}} WINDOW slot AS (PARTITION BY host, slot_name ORDER BY taken_at))
WHERE NOT active
GROUP BY host, slot_name, episode
