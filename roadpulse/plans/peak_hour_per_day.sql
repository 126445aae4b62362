-- uses: window_aggregates
-- Window with the highest mean per sensor and UTC day (earliest on ties).
SELECT sensor_id, CAST(window_start AS DATE) AS day,
       arg_max(window_start, (avg_cars_per_hour, -epoch(window_start))) AS window_start,
       max(avg_cars_per_hour) AS peak_avg,
       arg_max(records_count, (avg_cars_per_hour, -epoch(window_start))) AS records_count
FROM window_aggregates GROUP BY ALL
