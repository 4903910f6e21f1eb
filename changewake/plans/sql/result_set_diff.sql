SELECT query_id, seq, id,
       CASE WHEN NOT was_inside THEN 'added' WHEN inside THEN 'updated' ELSE 'deleted' END
           AS change,
       commit_ts
FROM (SELECT *, lag(inside, 1, false) OVER (PARTITION BY query_id, id ORDER BY step) AS was_inside
      FROM {{query_verdicts}})
WHERE seq IS NOT NULL AND (inside OR was_inside)
