-- uses: window_aggregates
-- Mean of the readings in windows starting within the trailing 24 hours.
SELECT sensor_id, window_start,
       sum(avg_cars_per_hour * records_count) OVER w / sum(records_count) OVER w AS rolling_avg,
       sum(records_count) OVER w AS rolling_count
FROM window_aggregates
WINDOW w AS (PARTITION BY sensor_id ORDER BY window_start RANGE BETWEEN INTERVAL '86399 seconds' PRECEDING AND CURRENT ROW)
