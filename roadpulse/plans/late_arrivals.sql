-- Per sensor: rows received after their hour window closed, and arrival delays.
SELECT sensor_id, count(*) AS rows,
       count(*) FILTER (WHERE ingested_at >= time_bucket(INTERVAL 1 HOUR, measured_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 1 HOUR) AS late_rows,
       max((epoch_us(ingested_at) - epoch_us(measured_at)) / 1e6) AS max_delay_seconds,
       avg((epoch_us(ingested_at) - epoch_us(measured_at)) / 1e6) AS avg_delay_seconds
FROM readings WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL
GROUP BY sensor_id
