-- uses: local_regression
-- Per sensor and UTC day: hourly windows by label, mean R², valid readings and mean intensity.
SELECT r.sensor_id, CAST(r.window_start AS DATE) AS day, count(*) AS windows,
       count(*) FILTER (WHERE trend_label = 'growing') AS growing,
       count(*) FILTER (WHERE trend_label = 'falling') AS falling,
       count(*) FILTER (WHERE trend_label = 'stable') AS stable,
       avg(r2_score) AS mean_r2, sum(r.records_count) AS valid_readings,
       sum(a.avg_cars_per_hour * a.records_count) / sum(a.records_count) AS avg_cars_per_hour
FROM local_regression r
JOIN (SELECT sensor_id,
             time_bucket(INTERVAL 1 HOUR, timezone('UTC', measured_at), TIMESTAMP '1970-01-01') AS window_start,
             avg(value) AS avg_cars_per_hour, count(*) AS records_count
      FROM readings
      WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL AND value IS NOT NULL AND isfinite(value) AND value >= 0
      GROUP BY ALL) a USING (sensor_id, window_start)
GROUP BY ALL
