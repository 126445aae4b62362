-- Latest-received valid reading per sensor and time (ties to the greater value).
SELECT sensor_id, timezone('UTC', measured_at) AS measured_at,
       arg_max(value, (ingested_at, value)) AS value, timezone('UTC', max(ingested_at)) AS ingested_at
FROM readings WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL AND value IS NOT NULL AND isfinite(value) AND value >= 0 GROUP BY sensor_id, measured_at
