-- uses: local_regression
-- One least-squares line per sensor over all valid readings against the mean R² of its hourly fits.
WITH valid AS (
    SELECT sensor_id, value AS y, floor(epoch(measured_at)) - epoch(TIMESTAMP '2025-01-01') AS x
    FROM readings
    WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL AND value IS NOT NULL
      AND isfinite(value) AND value >= 0
), g AS (
    SELECT sensor_id, regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy, regr_syy(y, x) AS syy,
           max(x) > min(x) AND max(y) > min(y) AS ok
    FROM valid GROUP BY sensor_id
), l AS (
    SELECT sensor_id, avg(r2_score) AS mean_local_r2, count(*) AS windows FROM local_regression GROUP BY sensor_id
)
SELECT g.sensor_id,
       CASE WHEN ok THEN sxy / sxx ELSE 0.0 END AS global_slope,
       CASE WHEN ok THEN least(1.0, greatest(0.0, sxy * sxy / (sxx * syy))) ELSE 0.0 END AS global_r2,
       mean_local_r2, windows
FROM g JOIN l USING (sensor_id)
