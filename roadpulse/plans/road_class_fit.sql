-- uses: daily_profile
-- Distance of each sensor's profile to the mean profile of the other sensors of each road class.
WITH means AS (
  SELECT sensor_id, sum(avg_value * readings) / sum(readings) AS mean FROM daily_profile GROUP BY sensor_id
), levels AS (
  SELECT sensor_id, h, coalesce(avg_value, mean) AS level, road_class
  FROM means CROSS JOIN (SELECT unnest(range(24)) AS h)
  LEFT JOIN (SELECT sensor_id, hour_of_day AS h, avg_value FROM daily_profile) USING (sensor_id, h)
  LEFT JOIN stations USING (sensor_id)
), centres AS (
  SELECT a.sensor_id, b.road_class AS class, a.h, any_value(a.level) AS level, avg(b.level) AS centre
  FROM levels a JOIN levels b ON a.h = b.h AND a.sensor_id <> b.sensor_id AND b.road_class IS NOT NULL
  GROUP BY ALL
), distances AS (
  SELECT sensor_id, class, sqrt(sum((level - centre) ** 2)) AS distance FROM centres GROUP BY ALL
), ranked AS (
  SELECT m.sensor_id, s.road_class, class, distance, min(distance) OVER (PARTITION BY m.sensor_id) AS least
  FROM means m LEFT JOIN stations s USING (sensor_id) LEFT JOIN distances USING (sensor_id)
)
SELECT sensor_id, any_value(road_class) AS road_class, any_value(distance) FILTER (class = road_class) AS own_distance,
       arg_min(class, (class IS DISTINCT FROM road_class, class)) FILTER (distance <= least + 1e-9) AS closest_class,
       arg_min(distance, (class IS DISTINCT FROM road_class, class)) FILTER (distance <= least + 1e-9) AS closest_distance
FROM ranked GROUP BY sensor_id
