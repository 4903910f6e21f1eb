WITH files AS (
    SELECT source AS group_name, 1 AS files,
           coalesce(len(regexp_extract_all(text, '[^\r\n]*(\r\n|\r|\n)|[^\r\n]+')), 0) AS lines
    FROM documents WHERE source IS NOT NULL
    UNION ALL SELECT unnest(['wal2json', 'debezium', 'drasi']), 0, 0)
SELECT group_name, sum(files)::BIGINT AS files, sum(lines)::BIGINT AS line_count
FROM files
GROUP BY ALL
