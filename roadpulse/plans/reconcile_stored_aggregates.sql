-- uses: window_aggregates
-- Stored one-hour statistics (latest run) against a fresh computation, March 1 to April 15 2025.
WITH s AS (
    SELECT sensor_id, timezone('UTC', window_start) AS window_start, records_count AS stored_count,
           avg_cars_per_hour AS stored_avg
    FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, window_start, window_end
              ORDER BY calculated_at DESC, records_count DESC, avg_cars_per_hour DESC, stddev_cars_per_hour DESC,
                       min_cars_per_hour DESC, max_cars_per_hour DESC) AS rn
          FROM stored_aggregates WHERE window_end = window_start + INTERVAL 1 HOUR)
    WHERE rn = 1 AND window_start >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND window_start < TIMESTAMPTZ '2025-04-16 00:00:00+00'
), f AS (
    SELECT sensor_id, window_start, records_count AS fresh_count, avg_cars_per_hour AS fresh_avg
    FROM window_aggregates
    WHERE window_start >= TIMESTAMP '2025-03-01' AND window_start < TIMESTAMP '2025-04-16'
)
SELECT sensor_id, window_start, stored_count, fresh_count, stored_avg, fresh_avg,
       CASE WHEN stored_count IS NULL THEN 'missing_stored' WHEN fresh_count IS NULL THEN 'missing_fresh'
            WHEN stored_count <> fresh_count THEN 'count_differs'
            WHEN abs(stored_avg - fresh_avg) > 1e-6 * greatest(abs(stored_avg), abs(fresh_avg)) THEN 'value_differs'
            ELSE 'match' END AS status
FROM s FULL OUTER JOIN f USING (sensor_id, window_start)
