SELECT r.country_id, r.fetched_at, r.page, r.pos, r.station_id, c.code AS country_code,
       c.name AS country_name
FROM (SELECT DISTINCT ON (country_id, fetched_at, page, pos) * FROM location_records) r
JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page, pos) AS rn
                     FROM (SELECT DISTINCT ON (fetched_at, page, pos) * FROM country_catalog)
                     WHERE id IS NOT NULL) WHERE rn = 1) c
  ON c.id = r.country_id
