-- with: _warehouse
, loading AS (
  SELECT * FROM skeys s
  WHERE EXISTS (SELECT 1 FROM matched m WHERE m.country_id = s.country_id AND m.lkey = s.lkey)),
place AS (
  SELECT country_id, lkey, ltext AS locality, country_code, country_name AS country
  FROM (SELECT *, row_number() OVER (PARTITION BY country_id, lkey ORDER BY requested_at DESC, request_id DESC) AS rn
        FROM loading)
  WHERE rn = 1),
first_scope AS (
  SELECT station_id, country_id, lkey
  FROM (SELECT p.station_id, s.country_id, s.lkey,
               row_number() OVER (PARTITION BY p.station_id ORDER BY s.requested_at, s.request_id) AS rn
        FROM passing p JOIN skeys s ON s.country_id = p.country_id AND s.lkey = p.lkey)
  WHERE rn = 1)
SELECT st.station_id, st.locality_name AS old_locality, l.country_name AS old_country, p.locality,
       p.country_code, p.country
FROM stations st JOIN loc l USING (locality_name) JOIN first_scope f USING (station_id)
JOIN place p ON p.country_id = f.country_id AND p.lkey = f.lkey
