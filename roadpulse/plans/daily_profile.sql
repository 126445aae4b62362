-- Mean valid value per sensor and UTC hour of day.
SELECT sensor_id, CAST(hour(timezone('UTC', measured_at)) AS INTEGER) AS hour_of_day, avg(value) AS avg_value,
       count(*) AS readings, count(DISTINCT CAST(timezone('UTC', measured_at) AS DATE)) AS days
FROM readings WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL AND value IS NOT NULL AND isfinite(value) AND value >= 0 GROUP BY ALL
