-- Median slope over all pairs of a window's readings in different seconds.
WITH points AS (
  SELECT sensor_id, time_bucket(INTERVAL 1 HOUR, measured_at) AS window_start, value AS y,
         floor(epoch_us(measured_at) / 1000000)::BIGINT AS x
  FROM readings WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL AND isfinite(value) AND value >= 0
), slopes AS (
  SELECT a.sensor_id, a.window_start, median((b.y - a.y) / (b.x - a.x)) AS slope
  FROM points a JOIN points b ON a.sensor_id = b.sensor_id AND a.window_start = b.window_start AND a.x < b.x
  GROUP BY ALL
)
SELECT sensor_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS records_count,
       coalesce(any_value(CASE WHEN abs(slope) > 1e-12 THEN slope END), 0) AS robust_slope
FROM points LEFT JOIN slopes USING (sensor_id, window_start)
GROUP BY sensor_id, window_start
