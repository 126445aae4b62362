-- Hourly least-squares fit of value over whole seconds into the window, per sensor.
WITH valid AS (
    SELECT sensor_id, value,
           time_bucket(INTERVAL 1 HOUR, timezone('UTC', measured_at), TIMESTAMP '1970-01-01') AS window_start,
           floor(epoch(measured_at)) AS s
    FROM readings
    WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL AND value IS NOT NULL
      AND NOT isnan(value) AND NOT isinf(value) AND value >= 0
), pts AS (
    SELECT sensor_id, window_start, value AS y, s - epoch(window_start) AS x FROM valid
), g AS (
    SELECT sensor_id, window_start, count(*) AS n,
           avg(x) AS mx, avg(y) AS my, min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1,
           regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy, regr_syy(y, x) AS syy
    FROM pts GROUP BY ALL
), f AS (
    SELECT *, CASE WHEN x1 > x0 AND y1 > y0 THEN sxy / sxx ELSE 0.0 END AS slope FROM g
)
SELECT sensor_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       n AS records_count,
       slope AS slope_per_second,
       CASE WHEN x1 > x0 AND y1 > y0 THEN my - slope * mx WHEN y1 = y0 THEN y0 ELSE my END AS intercept,
       CASE WHEN x1 > x0 AND y1 > y0 THEN least(1.0, greatest(0.0, sxy * sxy / (sxx * syy))) ELSE 0.0 END AS r2_score,
       CASE WHEN slope > 0.01 THEN 'growing' WHEN slope < -0.01 THEN 'falling' ELSE 'stable' END AS trend_label
FROM f
