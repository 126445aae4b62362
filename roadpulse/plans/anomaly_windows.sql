-- uses: window_aggregates
-- Hourly windows more than three deviations from the sensor's mean at that hour of day.
SELECT sensor_id, window_start, avg_cars_per_hour, hour_mean, hour_stddev,
       (avg_cars_per_hour - hour_mean) / hour_stddev AS z_score
FROM (SELECT *, avg(avg_cars_per_hour) OVER w AS hour_mean, stddev_samp(avg_cars_per_hour) OVER w AS hour_stddev,
             count(*) OVER w AS n
      FROM window_aggregates WINDOW w AS (PARTITION BY sensor_id, hour(window_start)))
WHERE n >= 5 AND hour_stddev > 0 AND abs((avg_cars_per_hour - hour_mean) / hour_stddev) > 3
