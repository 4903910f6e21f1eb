SELECT table_name, row_id,
       CASE WHEN arg_max(op, seq) = 'delete' THEN 'delete'
            WHEN arg_min(op, seq) = 'insert' THEN 'insert' ELSE 'update' END AS net_op,
       count(DISTINCT seq) AS changes, min(seq) AS first_seq, max(seq) AS last_seq,
       arg_max(commit_ts, seq) AS commit_ts
FROM row_changes
GROUP BY table_name, row_id
HAVING arg_min(op, seq) != 'insert' OR arg_max(op, seq) != 'delete'
