-- Span and density of each sensor's valid reporting.
SELECT sensor_id, timezone('UTC', min(measured_at)) AS first_reading, timezone('UTC', max(measured_at)) AS last_reading,
       count(*) AS valid_readings,
       count(DISTINCT time_bucket(INTERVAL 1 HOUR, timezone('UTC', measured_at), TIMESTAMP '1970-01-01')) AS active_hours,
       count(DISTINCT CAST(timezone('UTC', measured_at) AS DATE)) AS active_days
FROM readings WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL AND value IS NOT NULL AND isfinite(value) AND value >= 0 GROUP BY sensor_id
