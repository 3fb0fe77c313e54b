-- with: _warehouse
SELECT a.station_id, a.country_id, a.station_name, a.provider_name, a.latitude, a.longitude,
       a.locality, c.landings
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC, page DESC, pos DESC) AS rn
      FROM flat
      WHERE station_id IS NOT NULL AND station_name IS NOT NULL AND length(station_name) <= 300
        AND (provider_name IS NULL OR length(provider_name) <= 200)
        AND (latitude IS NULL OR latitude BETWEEN -90 AND 90)
        AND (longitude IS NULL OR longitude BETWEEN -180 AND 180)) a
JOIN (SELECT station_id, count(DISTINCT fetched_at) AS landings FROM flat
      WHERE station_id IS NOT NULL AND station_name IS NOT NULL AND length(station_name) <= 300
        AND (provider_name IS NULL OR length(provider_name) <= 200)
        AND (latitude IS NULL OR latitude BETWEEN -90 AND 90)
        AND (longitude IS NULL OR longitude BETWEEN -180 AND 180)
      GROUP BY station_id) c USING (station_id)
WHERE a.rn = 1
