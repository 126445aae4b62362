-- Valid readings with the last trend stored for their sensor before they arrived.
WITH told AS (
  SELECT sensor_id, calculated_at, max({'s': window_start, 'e': window_end, 't': trend_label}) AS w
  FROM stored_regression GROUP BY ALL
)
SELECT r.sensor_id, r.measured_at, r.value, r.ingested_at,
       told.w.t AS trend_label, told.w.s AS trend_window_start, told.calculated_at AS stored_at
FROM readings r ASOF LEFT JOIN told ON r.sensor_id = told.sensor_id AND r.ingested_at > told.calculated_at
WHERE r.sensor_id IS NOT NULL AND r.measured_at IS NOT NULL AND isfinite(r.value) AND r.value >= 0
