-- uses: local_regression
-- Label changes between a sensor's windows exactly one hour apart.
SELECT a.trend_label AS from_label, b.trend_label AS to_label, count(*) AS transitions
FROM local_regression a JOIN local_regression b
  ON a.sensor_id = b.sensor_id AND b.window_start = a.window_start + INTERVAL 1 HOUR
GROUP BY ALL
