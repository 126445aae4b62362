-- Runs of at least three consecutive zero readings (latest reading per sensor and time).
WITH latest AS (
    SELECT sensor_id, measured_at, arg_max(value, (ingested_at, value)) AS value
    FROM readings WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL AND value IS NOT NULL AND isfinite(value) AND value >= 0 GROUP BY sensor_id, measured_at
), marked AS (
    SELECT *, sum(CASE WHEN value = 0 AND (prev_v IS NULL OR prev_v <> 0) THEN 1 ELSE 0 END)
                  OVER (PARTITION BY sensor_id ORDER BY measured_at ROWS UNBOUNDED PRECEDING) AS run_no
    FROM (SELECT *, lag(value) OVER (PARTITION BY sensor_id ORDER BY measured_at) AS prev_v FROM latest)
)
SELECT sensor_id, timezone('UTC', min(measured_at)) AS outage_start, timezone('UTC', max(measured_at)) AS outage_end,
       count(*) AS zero_readings
FROM marked WHERE value = 0
GROUP BY sensor_id, run_no HAVING count(*) >= 3
