-- with: _warehouse
, ok AS (
  SELECT * FROM flat
  WHERE station_id IS NOT NULL AND station_name IS NOT NULL AND length(station_name) <= 300
    AND (provider_name IS NULL OR length(provider_name) <= 200)
    AND (latitude IS NULL OR latitude BETWEEN -90 AND 90)
    AND (longitude IS NULL OR longitude BETWEEN -180 AND 180)),
current AS (
  SELECT station_id, latitude, longitude
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC, page DESC, pos DESC) AS rn
        FROM ok)
  WHERE rn = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
  SELECT a.station_id, b.station_id AS neighbour_id,
         round(2 * 6371.0088 * asin(least(1, sqrt(
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))), 3) AS km
  FROM current a JOIN current b ON a.station_id <> b.station_id)
SELECT * FROM (
  SELECT station_id, CAST(row_number() OVER (PARTITION BY station_id ORDER BY km, neighbour_id) AS INTEGER) AS position,
         neighbour_id, km
  FROM pairs)
WHERE position <= 5
