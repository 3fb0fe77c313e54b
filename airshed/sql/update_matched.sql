-- with: _warehouse
SELECT t.station_id,
       CASE WHEN s.station_id IS NULL THEN t.station_name ELSE s.station_name END AS station_name,
       CASE WHEN s.station_id IS NULL THEN t.provider_name ELSE s.provider_name END AS provider_name,
       t.latitude, t.longitude, t.locality
FROM (SELECT station_id, station_name, provider_name, latitude, longitude, locality FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC, page DESC, pos DESC) AS rn FROM flat WHERE station_id IS NOT NULL AND fetched_at < TIMESTAMPTZ '2024-07-01 00:00:00+00') WHERE rn = 1) t
LEFT JOIN (SELECT station_id, station_name, provider_name, latitude, longitude, locality FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC, page DESC, pos DESC) AS rn FROM flat WHERE station_id IS NOT NULL AND fetched_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00') WHERE rn = 1) s USING (station_id)
