-- uses: filled_hourly_series
-- Correlation of neighbours' departures from their hour of day at each lag, the greatest per pair.
WITH d AS (
  SELECT sensor_id, epoch_us(window_start) // 3600000000 AS h,
         avg_cars_per_hour - avg(avg_cars_per_hour) OVER (PARTITION BY sensor_id, epoch_us(window_start) // 3600000000 % 24) AS d
  FROM filled_hourly_series
), places AS (
  SELECT sensor_id, radians(latitude) AS lat, radians(longitude) AS lon FROM stations
  WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT isnan(latitude) AND NOT isnan(longitude)
), pairs AS MATERIALIZED (
  SELECT * FROM (SELECT a.sensor_id AS sensor_a, b.sensor_id AS sensor_b,
         2 * 6371 * asin(sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2)) AS distance_km
  FROM places a JOIN places b ON a.sensor_id < b.sensor_id) WHERE distance_km <= 3
), lags AS (
  SELECT sensor_a, sensor_b, distance_km, lag_hours, corr(a.d, b.d) AS correlation, count(*) AS hours
  FROM (SELECT *, unnest(range(-6, 7)) AS lag_hours FROM pairs)
  JOIN d a ON a.sensor_id = sensor_a JOIN d b ON b.sensor_id = sensor_b AND b.h = a.h + lag_hours
  GROUP BY ALL
  HAVING count(*) >= 48 AND max(a.d) - min(a.d) > 1e-6 AND max(b.d) - min(b.d) > 1e-6
)
SELECT sensor_a, sensor_b, distance_km, lag_hours::INTEGER AS lag_hours, correlation, hours
FROM (SELECT *, max(correlation) OVER (PARTITION BY sensor_a, sensor_b) AS best FROM lags)
WHERE correlation >= best - 1e-9
QUALIFY row_number() OVER (PARTITION BY sensor_a, sensor_b ORDER BY abs(lag_hours), lag_hours DESC) = 1
