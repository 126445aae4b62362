-- Rejected readings with the first rule they fail.
SELECT sensor_id, timezone('UTC', measured_at) AS measured_at, value, timezone('UTC', ingested_at) AS ingested_at,
       CASE WHEN sensor_id IS NULL THEN 'null_sensor' WHEN measured_at IS NULL THEN 'null_time'
            WHEN value IS NULL THEN 'null_value' WHEN NOT isfinite(value) THEN 'not_finite'
            WHEN value < 0 THEN 'negative' END AS reason
FROM readings
WHERE NOT (sensor_id IS NOT NULL AND measured_at IS NOT NULL AND value IS NOT NULL AND isfinite(value) AND value >= 0)
