-- Every query's verdict on every snapshot row (null seq) and order change.
SELECT * EXCLUDE (query), query.query_id, query.endpoint, commit_ts >= query.registered_at AS seen,
       coalesce(op != 'delete' AND (query.min_amount IS NULL OR amount >= query.min_amount)
                AND (query.statuses IS NULL OR list_contains(query.statuses, status)),
                false) AS inside
FROM (SELECT *, unnest((SELECT list(q) FROM query_registry q)) AS query
      FROM {{bootstrap_then_changes}})
