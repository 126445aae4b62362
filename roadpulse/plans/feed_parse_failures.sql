-- Lines per export file by the first reason the preparation drops them.
WITH lines AS (
    SELECT file_name, trim(measured_at) AS ts_text, trim(value) AS v_text FROM feed_rows
), parsed AS (
    SELECT file_name,
        CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
             THEN try_strptime(replace(ts_text, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) END AS t,
        CASE WHEN regexp_full_match(v_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(v_text AS DOUBLE) END AS v
    FROM lines
), r AS (
    SELECT file_name,
        CASE WHEN t IS NULL THEN 'bad_time'
             WHEN v IS NULL OR NOT isfinite(v) THEN 'bad_value'
             WHEN t < TIMESTAMP '2024-11-01' OR t >= TIMESTAMP '2025-04-01' THEN 'out_of_period'
             WHEN v < 1.0 THEN 'below_min' END AS reason
    FROM parsed
)
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE reason = 'bad_time') AS bad_time,
       count(*) FILTER (WHERE reason = 'bad_value') AS bad_value,
       count(*) FILTER (WHERE reason = 'out_of_period') AS out_of_period,
       count(*) FILTER (WHERE reason = 'below_min') AS below_min,
       count(*) FILTER (WHERE reason IS NULL) AS kept
FROM r GROUP BY file_name
