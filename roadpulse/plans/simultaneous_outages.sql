-- uses: outage_periods
-- The outages running at each start, unless the next one starts before the first of them ends.
WITH starts AS (
  SELECT outage_start AS t, lead(outage_start) OVER (ORDER BY outage_start) AS following
  FROM (SELECT DISTINCT outage_start FROM outage_periods)
)
SELECT t AS common_start, min(outage_end) AS common_end, list(DISTINCT sensor_id ORDER BY sensor_id) AS sensors
FROM starts JOIN outage_periods ON outage_start <= t AND outage_end >= t
GROUP BY t, following
HAVING count(DISTINCT sensor_id) > 1 AND (following IS NULL OR following > min(outage_end))
