-- Stored regression windows of sensors 3, 4 and 5.
SELECT count(*) AS windows_count FROM stored_regression WHERE sensor_id IN (3, 4, 5)
