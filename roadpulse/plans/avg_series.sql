-- Stored hourly means of sensors 3, 4 and 5 in the first week of March 2025.
SELECT timezone('UTC', window_start) AS time, 'sensor_' || sensor_id AS metric, avg_cars_per_hour AS value
FROM stored_aggregates
WHERE sensor_id IN (3, 4, 5)
  AND window_start BETWEEN TIMESTAMPTZ '2025-03-01 00:00:00+00' AND TIMESTAMPTZ '2025-03-07 00:00:00+00'
