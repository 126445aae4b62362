-- Numeric columns from the key=value detail text of each distinct audit row.
SELECT check_name, check_status, timezone('UTC', checked_at) AS checked_at,
       TRY_CAST(nullif(regexp_extract(details, '(^|,)\s*rows_count=([+-]?[0-9]+)\s*(,|$)', 2), '') AS BIGINT) AS rows_count,
       TRY_CAST(nullif(regexp_extract(details, '(^|,)\s*total_rows=([+-]?[0-9]+)\s*(,|$)', 2), '') AS BIGINT) AS total_rows,
       TRY_CAST(nullif(regexp_extract(details, '(^|,)\s*negative_values=([+-]?[0-9]+)\s*(,|$)', 2), '') AS BIGINT) AS negative_values,
       TRY_CAST(nullif(regexp_extract(details, '(^|,)\s*null_timestamps=([+-]?[0-9]+)\s*(,|$)', 2), '') AS BIGINT) AS null_timestamps,
       TRY_CAST(nullif(regexp_extract(details, '(^|,)\s*aggregates=([+-]?[0-9]+)\s*(,|$)', 2), '') AS BIGINT) AS aggregates,
       TRY_CAST(nullif(regexp_extract(details, '(^|,)\s*regression_rows=([+-]?[0-9]+)\s*(,|$)', 2), '') AS BIGINT) AS regression_rows
FROM (SELECT DISTINCT * FROM check_log)
