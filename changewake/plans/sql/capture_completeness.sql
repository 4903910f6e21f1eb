WITH due AS (
    SELECT run_id, source_event_id, commit_ms, count(*) AS due
    FROM benchmark_runs JOIN {{keyed_writes}}
      ON commit_ms >= started_at AND commit_ms < coalesce(ended_at, 'infinity')
    GROUP BY ALL),
seen AS (
    SELECT r.run_id, source_event_id, commit_ms, count(*) AS seen
    FROM benchmark_runs r JOIN {{keyed_captures}} c ON c.approach = r.approach
     AND commit_ms >= started_at AND commit_ms < coalesce(ended_at, 'infinity')
    WHERE NOT is_delete
    GROUP BY ALL)
SELECT run_id, approach, coalesce(sum(due), 0)::BIGINT AS expected,
       coalesce(sum(seen), 0)::BIGINT AS observed,
       sum(least(coalesce(due, 0), coalesce(seen, 0)))::BIGINT AS "matched",
       expected - "matched" AS missing, observed - "matched" AS surplus
FROM benchmark_runs
LEFT JOIN (FROM due FULL JOIN seen USING (run_id, source_event_id, commit_ms)) USING (run_id)
GROUP BY run_id, approach
