-- Label and fit of each sensor's most recent stored one-hour window (latest run).
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY sensor_id, window_start, window_end
            ORDER BY calculated_at DESC, records_count DESC, slope_per_second DESC, r2_score DESC,
                     intercept DESC, trend_label DESC) AS rn
        FROM stored_regression WHERE window_end = window_start + INTERVAL 1 HOUR)
    WHERE rn = 1
)
SELECT sensor_id, timezone('UTC', window_start) AS window_start, trend_label, slope_per_second, r2_score,
       timezone('UTC', calculated_at) AS calculated_at
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY window_start DESC) AS k FROM latest)
WHERE k = 1
