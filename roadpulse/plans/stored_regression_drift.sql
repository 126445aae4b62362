-- uses: local_regression
-- Stored one-hour fits (latest run) against fresh ones, March 1 to April 15 2025.
WITH s AS (
    SELECT sensor_id, timezone('UTC', window_start) AS window_start, records_count AS stored_count,
           slope_per_second AS stored_slope, r2_score AS stored_r2, trend_label AS stored_label
    FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, window_start, window_end
              ORDER BY calculated_at DESC, records_count DESC, slope_per_second DESC, r2_score DESC) AS rn
          FROM stored_regression WHERE window_end = window_start + INTERVAL 1 HOUR)
    WHERE rn = 1 AND window_start >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND window_start < TIMESTAMPTZ '2025-04-16 00:00:00+00'
), f AS (
    SELECT sensor_id, window_start, records_count AS fresh_count, slope_per_second AS fresh_slope, r2_score AS fresh_r2,
           trend_label AS fresh_label
    FROM local_regression WHERE window_start >= TIMESTAMP '2025-03-01' AND window_start < TIMESTAMP '2025-04-16'
), j AS (
    SELECT *, fresh_slope - stored_slope AS slope_raw, fresh_r2 - stored_r2 AS r2_raw FROM s FULL OUTER JOIN f USING (sensor_id, window_start)
)
SELECT sensor_id, window_start, stored_count, fresh_count, stored_slope, fresh_slope,
       CASE WHEN abs(slope_raw) <= 1e-6 THEN 0 ELSE slope_raw END AS slope_diff, stored_r2, fresh_r2,
       CASE WHEN abs(r2_raw) <= 1e-6 THEN 0 ELSE r2_raw END AS r2_diff, stored_label, fresh_label,
       CASE WHEN stored_count IS NULL THEN 'missing_stored' WHEN fresh_count IS NULL THEN 'missing_fresh'
            WHEN stored_count <> fresh_count THEN 'count_differs'
            WHEN abs(slope_raw) > 1e-6 OR abs(r2_raw) > 1e-6 THEN 'fit_differs' ELSE 'match' END AS status
FROM j
