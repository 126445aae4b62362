-- Raw export lines -> five monthly virtual sensors on the first month's time axis.
WITH lines AS (
    SELECT trim(measured_at) AS ts_text, trim(value) AS v_text FROM feed_rows
), parsed AS (
    SELECT
        CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
             THEN try_strptime(replace(ts_text, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) END AS t,
        CASE WHEN regexp_full_match(v_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(v_text AS DOUBLE) END AS v
    FROM lines
)
SELECT (datediff('month', TIMESTAMP '2024-11-01', t) + 1)::BIGINT AS sensor_id,
       TIMESTAMP '2024-11-01' + (t - date_trunc('month', t)) AS measured_at,
       v AS value
FROM parsed
WHERE t >= TIMESTAMP '2024-11-01' AND t < TIMESTAMP '2025-04-01'
  AND isfinite(v) AND v >= 1.0
