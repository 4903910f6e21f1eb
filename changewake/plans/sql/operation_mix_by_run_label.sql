WITH tagged AS (
    SELECT approach,
           nullif(regexp_extract(notes, '^drasi filtered \[([^\[\]]+)\]', 1), '') AS query_id,
           CASE WHEN notes IS DISTINCT FROM 'drasi filtered [' || query_id || ']'
                THEN nullif(regexp_extract(notes, '\[([^\[\]]+)\]$', 1), '') END AS run_label,
           CASE WHEN lower(operation) IN ('c', 'r', 'insert') THEN 'insert'
                WHEN lower(operation) IN ('u', 'update') THEN 'update'
                WHEN lower(operation) IN ('d', 'delete') THEN 'delete' ELSE 'unknown' END AS op_norm
    FROM benchmark_events)
SELECT approach, run_label, query_id, op_norm, count(*) AS events,
       count(*) / sum(count(*)) OVER (PARTITION BY approach, run_label, query_id) AS share
FROM tagged
GROUP BY approach, run_label, query_id, op_norm
