-- Silences over ten minutes between consecutive distinct valid reading times of a sensor.
SELECT sensor_id, timezone('UTC', prev_t) AS gap_start, timezone('UTC', t) AS gap_end,
       (epoch_us(t) - epoch_us(prev_t)) / 1e6 AS gap_seconds
FROM (SELECT sensor_id, t, lag(t) OVER (PARTITION BY sensor_id ORDER BY t) AS prev_t
      FROM (SELECT DISTINCT sensor_id, measured_at AS t FROM readings WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL AND value IS NOT NULL AND isfinite(value) AND value >= 0))
WHERE (epoch_us(t) - epoch_us(prev_t)) / 1e6 > 600
