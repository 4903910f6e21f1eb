WITH panels (panel, metric) AS (VALUES
    ('commits', 'pg_stat_database_xact_commit'), ('inserts', 'pg_stat_database_tup_inserted'),
    ('updates', 'pg_stat_database_tup_updated'), ('receive', 'node_network_receive_bytes_total'),
    ('transmit', 'node_network_transmit_bytes_total'))
SELECT panel, window_end, sum(increase) / 60 AS per_second
FROM {{windowed_increases}} JOIN panels USING (metric)
WHERE panel NOT IN ('receive', 'transmit') OR device IS DISTINCT FROM 'lo'
GROUP BY ALL
