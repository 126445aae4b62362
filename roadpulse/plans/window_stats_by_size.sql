-- Statistics per sensor over 7-day windows aligned to 1970-01-01 (Thursdays).
SELECT sensor_id,
       time_bucket(INTERVAL 7 DAY, timezone('UTC', measured_at), TIMESTAMP '1970-01-01') AS window_start,
       window_start + INTERVAL 7 DAY AS window_end,
       count(*) AS records_count, avg(value) AS avg_cars_per_hour, min(value) AS min_cars_per_hour,
       max(value) AS max_cars_per_hour, coalesce(stddev_samp(value), 0.0) AS stddev_cars_per_hour
FROM readings WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL AND value IS NOT NULL AND isfinite(value) AND value >= 0 GROUP BY ALL
