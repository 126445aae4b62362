-- uses: local_regression
-- Valid readings more than three residual deviations off their window's line.
SELECT * EXCLUDE (s) FROM (
    SELECT p.sensor_id, timezone('UTC', p.measured_at) AS measured_at, p.value, p.window_start,
           f.intercept + f.slope_per_second * p.x AS fitted,
           p.value - (f.intercept + f.slope_per_second * p.x) AS residual,
           sqrt(sum(power(p.value - (f.intercept + f.slope_per_second * p.x), 2)) OVER (PARTITION BY p.sensor_id, p.window_start)
                / (f.records_count - 2)) AS s
    FROM (SELECT sensor_id, measured_at, value,
                 time_bucket(INTERVAL 1 HOUR, timezone('UTC', measured_at), TIMESTAMP '1970-01-01') AS window_start,
                 floor(epoch(measured_at)) - epoch(time_bucket(INTERVAL 1 HOUR, timezone('UTC', measured_at), TIMESTAMP '1970-01-01')) AS x
          FROM readings
          WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL AND value IS NOT NULL AND isfinite(value) AND value >= 0) p
    JOIN local_regression f USING (sensor_id, window_start)
    WHERE f.records_count >= 3)
WHERE s > 0 AND abs(residual) > 3 * s
