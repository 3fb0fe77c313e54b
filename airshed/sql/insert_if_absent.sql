-- with: _warehouse
SELECT * FROM (SELECT station_id, station_name, provider_name, latitude, longitude, locality FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC, page DESC, pos DESC) AS rn FROM flat WHERE station_id IS NOT NULL AND fetched_at < TIMESTAMPTZ '2024-07-01 00:00:00+00') WHERE rn = 1)
UNION ALL
SELECT station_id, station_name, provider_name, latitude, longitude, locality FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY fetched_at, page, pos) AS rn
  FROM flat WHERE station_id IS NOT NULL AND fetched_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
    AND station_id NOT IN (SELECT station_id FROM flat WHERE station_id IS NOT NULL
                           AND fetched_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'))
WHERE rn = 1
