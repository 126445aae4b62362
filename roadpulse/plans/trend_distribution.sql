-- Stored regression windows per label for sensors 3, 4 and 5.
SELECT trend_label, count(*) AS windows_count
FROM stored_regression WHERE sensor_id IN (3, 4, 5)
GROUP BY trend_label
