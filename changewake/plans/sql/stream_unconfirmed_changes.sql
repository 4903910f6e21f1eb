SELECT approach, seq, id, commit_ts, if(first_observed_at IS NULL, 'never', 'late') AS outcome,
       first_observed_at
FROM {{write_confirmations}}
WHERE first_observed_at IS NULL OR first_observed_at > commit_ts + INTERVAL 10 SECOND
