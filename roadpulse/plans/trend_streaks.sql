-- uses: local_regression
-- Longest run of consecutive hourly windows per sensor and label (earliest on ties).
SELECT sensor_id, trend_label, arg_min(streak_start, (-streak_hours, streak_start)) AS streak_start,
       max(streak_hours) AS streak_hours
FROM (SELECT sensor_id, trend_label, grp, min(window_start) AS streak_start, count(*) AS streak_hours
      FROM (SELECT *, epoch(window_start) / 3600 - row_number() OVER (PARTITION BY sensor_id, trend_label ORDER BY window_start) AS grp
            FROM local_regression)
      GROUP BY ALL)
GROUP BY sensor_id, trend_label
