SELECT 'reading_sensor' AS relation, sensor_id AS id, count(*) AS n
FROM (SELECT DISTINCT ON (sensor_id, fetched_at, page, pos) sensor_id FROM measurement_records)
WHERE sensor_id NOT IN (SELECT s.id FROM (SELECT unnest(sensors) AS s FROM location_details)
                        WHERE s.id IS NOT NULL)
GROUP BY ALL
UNION ALL
SELECT 'station_country', country_id, count(*)
FROM (SELECT DISTINCT ON (country_id, fetched_at, page, pos) country_id FROM location_records)
WHERE country_id NOT IN (SELECT id FROM country_catalog WHERE id IS NOT NULL)
GROUP BY ALL
UNION ALL
SELECT 'detail_station', station_id, count(*)
FROM (SELECT DISTINCT ON (station_id, fetched_at) station_id FROM location_details)
WHERE station_id NOT IN (SELECT station_id FROM location_records WHERE station_id IS NOT NULL)
GROUP BY ALL
