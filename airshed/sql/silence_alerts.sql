-- with: _warehouse
, deliveries AS (SELECT DISTINCT sensor_id, fetched_at FROM checked WHERE reason IS NULL),
following AS (
  SELECT *, lead(fetched_at) OVER (PARTITION BY sensor_id ORDER BY fetched_at) AS resumed_at FROM deliveries)
SELECT sensor_id, fetched_at AS silent_since, resumed_at
FROM following
WHERE coalesce(resumed_at, (SELECT max(fetched_at) FROM measurement_records)) > fetched_at + INTERVAL 24 HOURS
