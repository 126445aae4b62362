-- Arrivals of each sensor that are followed by more than ten minutes without another.
WITH seen AS (
  SELECT sensor_id, ingested_at AS last_seen, lead(ingested_at) OVER (PARTITION BY sensor_id ORDER BY ingested_at) AS returned
  FROM (SELECT DISTINCT sensor_id, ingested_at FROM readings WHERE sensor_id IS NOT NULL)
)
SELECT sensor_id, last_seen, last_seen + INTERVAL 600 SECONDS AS alert_at
FROM seen WHERE coalesce(returned, (SELECT max(ingested_at) FROM readings)) > last_seen + INTERVAL 600 SECONDS
