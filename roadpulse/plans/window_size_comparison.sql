-- Per sensor: hourly trend labels against the labels of their two half hours.
WITH pts AS (
    SELECT sensor_id, value AS y, timezone('UTC', measured_at) AS t, floor(epoch(measured_at)) AS s
    FROM readings
    WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL AND value IS NOT NULL AND isfinite(value) AND value >= 0
), fits AS (
    SELECT size, sensor_id, ws,
           CASE WHEN max(x) > min(x) AND max(y) > min(y) THEN regr_sxy(y, x) / regr_sxx(y, x) ELSE 0.0 END AS slope
    FROM (SELECT 'hour' AS size, sensor_id, y, time_bucket(INTERVAL 1 HOUR, t, TIMESTAMP '1970-01-01') AS ws,
                 s - epoch(time_bucket(INTERVAL 1 HOUR, t, TIMESTAMP '1970-01-01')) AS x FROM pts
          UNION ALL
          SELECT 'half', sensor_id, y, time_bucket(INTERVAL 30 MINUTE, t, TIMESTAMP '1970-01-01'),
                 s - epoch(time_bucket(INTERVAL 30 MINUTE, t, TIMESTAMP '1970-01-01')) FROM pts)
    GROUP BY size, sensor_id, ws
), labelled AS (
    SELECT *, CASE WHEN slope > 0.01 THEN 'growing' WHEN slope < -0.01 THEN 'falling' ELSE 'stable' END AS label FROM fits
), per_hour AS (
    SELECT h.sensor_id, h.ws, count(*) AS halves, count(*) FILTER (WHERE f.label = h.label) AS same
    FROM labelled h JOIN labelled f
      ON f.size = 'half' AND h.size = 'hour' AND f.sensor_id = h.sensor_id
     AND time_bucket(INTERVAL 1 HOUR, f.ws, TIMESTAMP '1970-01-01') = h.ws
    GROUP BY ALL
)
SELECT sensor_id, count(*) AS hours_compared, count(*) FILTER (WHERE same = 2) AS agree_both,
       count(*) FILTER (WHERE same = 1) AS agree_one, count(*) FILTER (WHERE same = 0) AS agree_none,
       (count(*) FILTER (WHERE same = 2)) / count(*) AS agreement_share
FROM per_hour WHERE halves = 2 GROUP BY sensor_id
