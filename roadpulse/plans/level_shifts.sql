-- uses: window_aggregates
-- The split of each sensor's history that explains most of its departures from the usual mean at that hour of day.
WITH d AS (
    SELECT sensor_id, window_start, avg_cars_per_hour - avg(avg_cars_per_hour) OVER (PARTITION BY sensor_id, hour(window_start)) AS d
    FROM window_aggregates
), splits AS (
    SELECT b.sensor_id, b.window_start AS shift_at, avg(a.d) FILTER (a.window_start < b.window_start) AS level_before,
           avg(a.d) FILTER (a.window_start >= b.window_start) AS level_after,
           count(*) FILTER (a.window_start < b.window_start) AS n1, count(*) AS n, sum(a.d * a.d) AS squares, max(abs(a.d)) AS top
    FROM d a JOIN d b USING (sensor_id) GROUP BY b.sensor_id, b.window_start
), gains AS (
    SELECT *, n1 * (n - n1) / n * (level_before - level_after) ^ 2 AS gain FROM splits WHERE n1 > 0 AND top > 1e-6
)
SELECT sensor_id, shift_at, level_before, level_after, gain / squares AS explained_share
FROM (SELECT *, max(gain) OVER (PARTITION BY sensor_id) AS best FROM gains)
WHERE gain >= best * (1 - 1e-9)
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY shift_at) = 1
