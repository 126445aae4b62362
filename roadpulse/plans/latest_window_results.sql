-- Latest stored regression row per window (ties: records_count, slope, r2, all greatest).
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, window_start, window_end
        ORDER BY calculated_at DESC, records_count DESC, slope_per_second DESC, r2_score DESC,
                 intercept DESC, trend_label DESC) AS rn
    FROM stored_regression)
WHERE rn = 1
