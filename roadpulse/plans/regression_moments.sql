-- Hourly count, means and centred sums of x (whole seconds into the window) and value.
WITH pts AS (
    SELECT sensor_id, value AS y,
           time_bucket(INTERVAL 1 HOUR, timezone('UTC', measured_at), TIMESTAMP '1970-01-01') AS window_start,
           floor(epoch(measured_at)) - epoch(time_bucket(INTERVAL 1 HOUR, timezone('UTC', measured_at), TIMESTAMP '1970-01-01')) AS x
    FROM readings WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL AND value IS NOT NULL AND isfinite(value) AND value >= 0
)
SELECT sensor_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n,
       avg(x) AS mean_x, avg(y) AS mean_y, regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy, regr_syy(y, x) AS syy
FROM pts GROUP BY ALL
