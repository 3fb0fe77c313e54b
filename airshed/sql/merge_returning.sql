-- with: _warehouse
SELECT s.station_id, CASE WHEN t.station_id IS NULL THEN 'insert' ELSE 'update' END AS action
FROM (SELECT station_id, station_name, provider_name, latitude, longitude, locality FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC, page DESC, pos DESC) AS rn FROM flat WHERE station_id IS NOT NULL AND fetched_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00') WHERE rn = 1) s
LEFT JOIN (SELECT station_id, station_name, provider_name, latitude, longitude, locality FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC, page DESC, pos DESC) AS rn FROM flat WHERE station_id IS NOT NULL AND fetched_at < TIMESTAMPTZ '2024-07-01 00:00:00+00') WHERE rn = 1) t ON t.station_id = s.station_id
