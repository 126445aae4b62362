-- uses: local_regression
-- The ten steepest rising windows of each UTC day.
SELECT * FROM (
    SELECT CAST(window_start AS DATE) AS day,
           CAST(row_number() OVER (PARTITION BY CAST(window_start AS DATE)
                ORDER BY slope_per_second DESC, sensor_id, window_start) AS INTEGER) AS rank,
           sensor_id, window_start, slope_per_second, r2_score
    FROM local_regression)
WHERE rank <= 10
