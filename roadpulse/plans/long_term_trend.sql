-- uses: window_aggregates
-- Least-squares change per day of hourly means centred on their weekday and hour.
WITH c AS (
    SELECT sensor_id, x - avg(x) OVER w AS dx, y - avg(y) OVER w AS dy
    FROM (SELECT sensor_id, window_start, epoch(window_start) / 86400.0 - 20000 AS x, avg_cars_per_hour AS y FROM window_aggregates)
    WINDOW w AS (PARTITION BY sensor_id, dayofweek(window_start), hour(window_start))
), s AS (
    SELECT sensor_id, count(*) AS windows, sum(dx * dy) AS sxy, sum(dx * dx) AS sxx, sum(dy * dy) AS syy, max(abs(dy)) AS top
    FROM c GROUP BY sensor_id
)
SELECT sensor_id, windows, CASE WHEN sxx > 1e-9 AND top > 1e-6 THEN sxy / sxx ELSE 0 END AS slope_per_day,
       CASE WHEN sxx > 1e-9 AND top > 1e-6 THEN sxy * sxy / (sxx * syy) ELSE 0 END AS r2_score
FROM s
