-- Valid readings per sensor in bins of 250 cars per hour.
SELECT sensor_id, 250.0 * floor(value / 250.0) AS bin_lower, count(*) AS readings
FROM readings WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL AND value IS NOT NULL AND isfinite(value) AND value >= 0 GROUP BY ALL
