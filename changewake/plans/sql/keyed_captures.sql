SELECT *, date_trunc('millisecond', source_commit_ts) AS commit_ms,
       coalesce(operation IN ('delete', 'd'), false) AS is_delete
FROM benchmark_events
WHERE source_commit_ts IS NOT NULL AND (notes IS NULL OR NOT starts_with(notes, 'drasi filtered'))
