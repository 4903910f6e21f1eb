SELECT approach, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS missed_changes,
       min(commit_ts) AS from_ts, max(commit_ts) AS to_ts
FROM (SELECT *, count(first_observed_at) OVER (PARTITION BY approach ORDER BY seq) AS confirmed
      FROM {{write_confirmations}})
WHERE first_observed_at IS NULL
GROUP BY approach, confirmed
