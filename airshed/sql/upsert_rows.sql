-- with: _warehouse
SELECT coalesce(t.station_id, s.station_id) AS station_id,
       CASE WHEN s.station_id IS NULL THEN t.station_name ELSE s.station_name END AS station_name,
       CASE WHEN s.station_id IS NULL THEN t.provider_name ELSE s.provider_name END AS provider_name,
       CASE WHEN s.station_id IS NULL THEN t.latitude ELSE s.latitude END AS latitude,
       CASE WHEN s.station_id IS NULL THEN t.longitude ELSE s.longitude END AS longitude,
       CASE WHEN t.station_id IS NULL THEN s.locality ELSE t.locality END AS locality
FROM (SELECT station_id, station_name, provider_name, latitude, longitude, locality FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC, page DESC, pos DESC) AS rn FROM flat WHERE station_id IS NOT NULL AND fetched_at < TIMESTAMPTZ '2024-07-01 00:00:00+00') WHERE rn = 1) t
FULL OUTER JOIN (SELECT station_id, station_name, provider_name, latitude, longitude, locality FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC, page DESC, pos DESC) AS rn FROM flat WHERE station_id IS NOT NULL AND fetched_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00') WHERE rn = 1) s
  ON t.station_id = s.station_id
