-- Latest statistics and latest fit of every stored window, side by side.
WITH a AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, window_start, window_end
        ORDER BY calculated_at DESC, records_count DESC, avg_cars_per_hour DESC, stddev_cars_per_hour DESC,
                 min_cars_per_hour DESC, max_cars_per_hour DESC) AS rn FROM stored_aggregates) WHERE rn = 1
), r AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, window_start, window_end
        ORDER BY calculated_at DESC, records_count DESC, slope_per_second DESC, r2_score DESC,
                 intercept DESC, trend_label DESC) AS rn FROM stored_regression) WHERE rn = 1
)
SELECT coalesce(a.sensor_id, r.sensor_id) AS sensor_id,
       timezone('UTC', coalesce(a.window_start, r.window_start)) AS window_start,
       timezone('UTC', coalesce(a.window_end, r.window_end)) AS window_end,
       a.avg_cars_per_hour, a.stddev_cars_per_hour, r.slope_per_second, r.r2_score, r.trend_label,
       timezone('UTC', a.calculated_at) AS agg_calculated_at, timezone('UTC', r.calculated_at) AS reg_calculated_at,
       CASE WHEN a.sensor_id IS NOT NULL AND r.sensor_id IS NOT NULL THEN 'both'
            WHEN a.sensor_id IS NOT NULL THEN 'aggregates_only' ELSE 'regression_only' END AS status
FROM a FULL OUTER JOIN r USING (sensor_id, window_start, window_end)
