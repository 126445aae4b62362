-- Source-quality gate row over the whole readings table.
SELECT 'source_data_quality' AS check_name,
       CASE WHEN neg > 0 OR nts > 0 THEN 'failed' ELSE 'success' END AS check_status,
       format('total_rows={}, negative_values={}, null_timestamps={}', n, neg, nts) AS details
FROM (SELECT count(*) AS n,
             count(*) FILTER (WHERE value < 0) AS neg,
             count(*) FILTER (WHERE measured_at IS NULL) AS nts
      FROM readings)
