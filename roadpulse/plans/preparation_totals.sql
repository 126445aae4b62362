-- uses: prepare_virtual_sensors
-- Raw lines read and prepared rows kept.
SELECT (SELECT count(*) FROM feed_rows) AS input_rows, (SELECT count(*) FROM prepare_virtual_sensors) AS output_rows
