-- uses: window_aggregates
-- Every hour between a sensor's first and last, missing means estimated from the daily rhythm.
WITH typical AS (
    SELECT sensor_id, hour(window_start) AS h, avg(avg_cars_per_hour) AS typical FROM window_aggregates GROUP BY ALL
), hours AS (
    SELECT sensor_id, avg(avg_cars_per_hour) AS overall,
           unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 HOUR)) AS window_start
    FROM window_aggregates GROUP BY sensor_id
), known AS (
    SELECT sensor_id, window_start, avg_cars_per_hour - typical AS off
    FROM window_aggregates w JOIN typical t USING (sensor_id) WHERE t.h = hour(w.window_start)
), placed AS (
    SELECT g.sensor_id, g.window_start, w.avg_cars_per_hour, coalesce(t.typical, g.overall) AS typical,
           p.off AS off1, epoch(g.window_start) - epoch(p.window_start) AS since,
           n.off AS off2, epoch(n.window_start) - epoch(g.window_start) AS until
    FROM hours g LEFT JOIN window_aggregates w USING (sensor_id, window_start)
    LEFT JOIN typical t ON t.sensor_id = g.sensor_id AND t.h = hour(g.window_start)
    ASOF JOIN known p ON p.sensor_id = g.sensor_id AND p.window_start <= g.window_start
    ASOF JOIN known n ON n.sensor_id = g.sensor_id AND n.window_start >= g.window_start
), estimated AS (
    SELECT *, typical + (off1 * until + off2 * since) / (since + until) AS estimate FROM placed
)
SELECT sensor_id, window_start, CASE WHEN avg_cars_per_hour IS NOT NULL THEN avg_cars_per_hour
       WHEN estimate < 1e-6 THEN 0 ELSE estimate END AS avg_cars_per_hour, avg_cars_per_hour IS NULL AS filled
FROM estimated
