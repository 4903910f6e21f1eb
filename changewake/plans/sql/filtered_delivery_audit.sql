WITH due AS (
    SELECT source_event_id, commit_ms FROM {{keyed_writes}}
    WHERE amount >= 500 AND status IN ('PAID', 'SHIPPED')),
posted AS (
    SELECT source_event_id, date_trunc('millisecond', source_commit_ts) AS commit_ms, notes
    FROM benchmark_events WHERE approach = 'drasi' AND source_commit_ts IS NOT NULL),
delivered AS (
    SELECT source_event_id, commit_ms FROM posted
    WHERE starts_with(notes, 'drasi filtered [high-value-orders]')),
problems AS (
    SELECT *, 'missing' AS problem FROM (FROM due EXCEPT FROM delivered)
    UNION ALL SELECT *, 'unexpected' FROM (FROM delivered EXCEPT FROM due))
SELECT *, EXISTS (FROM posted WHERE posted.source_event_id = problems.source_event_id
                  AND posted.commit_ms = problems.commit_ms
                  AND starts_with(notes, 'drasi sink webhook')) AS seen_unfiltered
FROM problems
