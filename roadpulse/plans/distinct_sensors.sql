-- Sensors present in the readings, invalid rows included.
SELECT DISTINCT sensor_id FROM readings WHERE sensor_id IS NOT NULL
