WITH members (publication, table_name) AS (VALUES
    ('app_cdc_pub', 'public.orders'), ('app_cdc_pub_advanced', 'public.orders'),
    ('app_cdc_pub_advanced', 'public.customers'), ('empty_pub', NULL))
SELECT publication, string_agg(DISTINCT table_name, ', ' ORDER BY table_name) AS member_tables,
       count(DISTINCT seq) AS changes, count(DISTINCT seq) FILTER (op = 'insert') AS inserts,
       count(DISTINCT seq) FILTER (op = 'update') AS updates,
       count(DISTINCT seq) FILTER (op = 'delete') AS deletes, count(DISTINCT txn_id) AS transactions
FROM members LEFT JOIN row_changes USING (table_name)
GROUP BY publication
