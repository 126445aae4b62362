-- Sensor and time pairs reported more than once, repeats against conflicts.
SELECT sensor_id, timezone('UTC', measured_at) AS measured_at, count(*) AS rows,
       count(DISTINCT value) AS distinct_values,
       CASE WHEN count(DISTINCT value) <= 1 THEN 'repeat' ELSE 'conflict' END AS kind
FROM readings WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL
GROUP BY sensor_id, measured_at HAVING count(*) >= 2
