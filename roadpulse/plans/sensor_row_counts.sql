-- uses: prepare_virtual_sensors
-- Prepared rows per virtual sensor.
SELECT sensor_id, count(*) AS rows FROM prepare_virtual_sensors GROUP BY sensor_id
