-- Rows per sensor failing each validation rule, and valid rows.
SELECT sensor_id, count(*) AS total_rows,
       count(*) FILTER (WHERE measured_at IS NULL) AS null_time,
       count(*) FILTER (WHERE value IS NULL) AS null_value,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT isfinite(value)) AS not_finite,
       count(*) FILTER (WHERE isfinite(value) AND value < 0) AS negative,
       count(*) FILTER (WHERE value = 0) AS zero,
       count(*) FILTER (WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL AND isfinite(value) AND value >= 0) AS valid
FROM readings GROUP BY sensor_id
