SELECT (2 ** floor(log2(size)))::BIGINT AS from_changes, count(*) AS transactions,
       sum(size)::BIGINT AS changes, max(size) AS largest
FROM (SELECT count(DISTINCT seq) AS size FROM row_changes GROUP BY txn_id)
GROUP BY ALL
