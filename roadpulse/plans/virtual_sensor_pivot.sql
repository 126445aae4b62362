-- uses: prepare_virtual_sensors
-- Hourly mean of each virtual sensor side by side.
SELECT time_bucket(INTERVAL 1 HOUR, measured_at, TIMESTAMP '1970-01-01') AS window_start,
       avg(value) FILTER (WHERE sensor_id = 1) AS sensor_1, avg(value) FILTER (WHERE sensor_id = 2) AS sensor_2,
       avg(value) FILTER (WHERE sensor_id = 3) AS sensor_3, avg(value) FILTER (WHERE sensor_id = 4) AS sensor_4,
       avg(value) FILTER (WHERE sensor_id = 5) AS sensor_5
FROM prepare_virtual_sensors GROUP BY 1
