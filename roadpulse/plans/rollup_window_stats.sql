-- Reading statistics per sensor and day, per sensor, and overall.
SELECT CASE grouping(sensor_id, day) WHEN 0 THEN 'sensor_day' WHEN 1 THEN 'sensor' ELSE 'all' END AS level,
       sensor_id, day, count(*) AS readings, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT sensor_id, CAST(timezone('UTC', measured_at) AS DATE) AS day, value FROM readings WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL AND value IS NOT NULL AND isfinite(value) AND value >= 0)
GROUP BY ROLLUP (sensor_id, day)
