SELECT host, slot_name, taken_at,
       lag(health, 1, 'ok') OVER (PARTITION BY host, slot_name ORDER BY taken_at)
           AS previous_health,
       health, retained_bytes
FROM (SELECT *, CASE WHEN restart_lsn IS NULL THEN 'lost'
                     WHEN retained_bytes > 2147483648 THEN 'over_cap'
                     WHEN NOT active THEN 'inactive' ELSE 'ok' END AS health
      FROM {{slot_polls}})
QUALIFY health != previous_health
