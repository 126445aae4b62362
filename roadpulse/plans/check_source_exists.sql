-- Existence gate row over the whole readings table.
SELECT 'source_data_exists' AS check_name,
       CASE WHEN count(*) = 0 THEN 'failed' ELSE 'success' END AS check_status,
       CASE WHEN count(*) = 0 THEN 'readings is empty' ELSE 'rows_count=' || count(*) END AS details
FROM readings
