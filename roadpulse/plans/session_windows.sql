-- Reporting sessions of valid readings split by silences of five minutes or more.
SELECT sensor_id, timezone('UTC', min(measured_at)) AS first_reading, timezone('UTC', max(measured_at)) AS last_reading,
       count(*) AS readings, avg(value) AS avg_value
FROM (SELECT *, sum(CASE WHEN prev_t IS NULL OR epoch_us(measured_at) - epoch_us(prev_t) >= 300000000 THEN 1 ELSE 0 END)
                    OVER (PARTITION BY sensor_id ORDER BY measured_at ROWS UNBOUNDED PRECEDING) AS session_no
      FROM (SELECT sensor_id, measured_at, value,
                   lag(measured_at) OVER (PARTITION BY sensor_id ORDER BY measured_at) AS prev_t
            FROM readings WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL AND value IS NOT NULL AND isfinite(value) AND value >= 0))
GROUP BY sensor_id, session_no
