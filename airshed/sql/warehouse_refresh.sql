-- with: _warehouse
SELECT c.request_id, c.error IS NULL AS country_found,
       CAST(CASE WHEN c.error IS NULL THEN coalesce(k.stations, 0) ELSE 0 END AS BIGINT) AS stations,
       CAST(CASE WHEN c.error IS NULL THEN coalesce(k.readings, 0) ELSE 0 END AS BIGINT) AS readings,
       CASE WHEN c.error IS NOT NULL THEN 'no_country'
            WHEN coalesce(k.stations, 0) = 0 THEN 'no_stations' ELSE 'loaded' END AS status
FROM cmatch c
LEFT JOIN (SELECT x.country_id, x.lkey, count(*) AS stations, sum(coalesce(fc.n, 0)) AS readings
           FROM (SELECT DISTINCT m.country_id, m.lkey, m.station_id
                 FROM matched m WHERE m.station_id IN (SELECT station_id FROM stations)) x
           LEFT JOIN (SELECT station_id, count(*) AS n FROM facts GROUP BY ALL) fc USING (station_id)
           GROUP BY x.country_id, x.lkey) k
  ON k.country_id = c.country_id
 AND k.lkey = lower(regexp_replace(c.locality, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
