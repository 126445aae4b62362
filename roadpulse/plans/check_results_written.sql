-- Result gate row over both stored result tables.
SELECT 'spark_results_written' AS check_name,
       CASE WHEN a = 0 OR r = 0 THEN 'failed' ELSE 'success' END AS check_status,
       format('aggregates={}, regression_rows={}', a, r) AS details
FROM (SELECT (SELECT count(*) FROM stored_aggregates) AS a, (SELECT count(*) FROM stored_regression) AS r)
