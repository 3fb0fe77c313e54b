-- Common steps from the landed tables to the warehouse a full load builds.
-- White space stripped at both ends is: [\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]
cat AS (SELECT DISTINCT ON (fetched_at, page, pos) * FROM country_catalog),
scopes AS (
  SELECT request_id, requested_at, country, locality,
         lower(regexp_replace(country, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS name_key
  FROM report_scopes),
choice AS (
  SELECT * FROM (
    SELECT *, lower(name) AS name_key,
           row_number() OVER (PARTITION BY lower(name) ORDER BY fetched_at DESC, page, pos) AS rn
    FROM cat WHERE name IS NOT NULL) WHERE rn = 1),
cmatch AS (
  SELECT s.request_id, s.requested_at, s.locality, c.id AS country_id, c.code AS country_code,
         c.name AS country_name, c.fetched_at AS c_fetched_at, c.page AS c_page, c.pos AS c_pos,
         CASE WHEN c.name_key IS NULL THEN 'not_found'
              WHEN c.id IS NULL OR c.id = 0 OR c.code IS NULL OR c.code = ''
                   OR c.name IS NULL OR c.name = '' THEN 'invalid_record' END AS error
  FROM scopes s LEFT JOIN choice c ON s.name_key = c.name_key),
skeys AS (
  SELECT request_id, requested_at, country_id, country_code, country_name,
         lower(regexp_replace(locality, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS lkey,
         regexp_replace(locality, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS ltext
  FROM cmatch
  WHERE error IS NULL AND regexp_replace(locality, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''),
recs AS (SELECT DISTINCT ON (country_id, fetched_at, page, pos) * FROM location_records),
flat AS (
  SELECT country_id, fetched_at, page, pos, station_id, name AS station_name,
         provider.name AS provider_name, coordinates.latitude AS latitude,
         coordinates.longitude AS longitude, locality,
         lower(regexp_replace(locality, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS lkey
  FROM recs),
matched AS (
  SELECT f.* FROM flat f
  WHERE EXISTS (SELECT 1 FROM skeys s WHERE s.country_id = f.country_id AND s.lkey = f.lkey)),
loc AS (
  SELECT ltext AS locality_name, country_code, country_name FROM (
    SELECT s.*, row_number() OVER (PARTITION BY ltext ORDER BY requested_at DESC, request_id DESC) AS rn
    FROM skeys s
    WHERE EXISTS (SELECT 1 FROM matched m WHERE m.country_id = s.country_id AND m.lkey = s.lkey))
  WHERE rn = 1),
passing AS (
  SELECT * FROM matched
  WHERE station_id IS NOT NULL AND station_name IS NOT NULL AND length(station_name) <= 300
    AND (provider_name IS NULL OR length(provider_name) <= 200)
    AND (latitude IS NULL OR latitude BETWEEN -90 AND 90)
    AND (longitude IS NULL OR longitude BETWEEN -180 AND 180)),
home AS (
  SELECT station_id, ltext FROM (
    SELECT p.station_id, s.ltext,
           row_number() OVER (PARTITION BY p.station_id ORDER BY s.requested_at, s.request_id) AS rn
    FROM passing p JOIN skeys s ON s.country_id = p.country_id AND s.lkey = p.lkey)
  WHERE rn = 1),
stations AS (
  SELECT a.station_id, a.station_name, a.provider_name, a.latitude, a.longitude,
         h.ltext AS locality_name
  FROM (SELECT * FROM (
          SELECT p.*, row_number() OVER (PARTITION BY station_id
                                         ORDER BY fetched_at DESC, page DESC, pos DESC) AS rn
          FROM passing p) WHERE rn = 1) a
  JOIN home h USING (station_id)),
det AS (SELECT DISTINCT ON (station_id, fetched_at) * FROM location_details),
entries AS (
  SELECT station_id, fetched_at, generate_subscripts(sensors, 1) - 1 AS idx,
         unnest(sensors) AS e
  FROM det),
monitored AS (
  SELECT * FROM (
    SELECT x.station_id, x.e.id AS sensor_id, x.e.parameter.id AS parameter_id,
           m.parameter_name, m.unit, x.e.parameter.units AS sensor_unit, x.idx AS sensor_pos,
           row_number() OVER (PARTITION BY x.station_id, x.e.id
                              ORDER BY x.fetched_at DESC, x.idx DESC) AS rn
    FROM entries x JOIN monitor_config m ON x.e.parameter.id = m.parameter_id
    WHERE x.e.id IS NOT NULL AND x.e.id <> 0)
  WHERE rn = 1),
readings AS (SELECT DISTINCT ON (sensor_id, fetched_at, page, pos) * FROM measurement_records),
parsed AS (
  SELECT r.*,
         CASE WHEN regexp_full_match(regexp_replace(value, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(regexp_replace(value, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS num0,
         CASE WHEN regexp_full_match(period.datetimeFrom.utc,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_strptime(regexp_replace(period.datetimeFrom.utc, 'Z$', '+00:00'),
                                                '%Y-%m-%dT%H:%M:%S%z')) END AS ts
  FROM readings r),
num AS (SELECT *, CASE WHEN isfinite(num0) THEN num0 END AS number FROM parsed),
split AS (SELECT *, number * 10000.0 AS p, number * 134217729.0 AS c FROM num),
hi AS (SELECT *, c - (c - number) AS h FROM split),
scaled AS (
  SELECT *, CASE WHEN p - floor(p) = 0.5 AND ((h * 10000.0 - p) + (number - h) * 10000.0) > 0 THEN ceil(p)
                 WHEN p - floor(p) = 0.5 AND ((h * 10000.0 - p) + (number - h) * 10000.0) < 0 THEN floor(p)
                 ELSE round_even(p, 0) END AS k
  FROM hi),
checked AS (
  SELECT *,
         CASE WHEN abs(number) < 1e7 AND abs(k) <= 9999999999
              THEN CAST(CAST(k AS BIGINT) AS DECIMAL(18,0)) / 10000 END AS value_dec,
         CASE WHEN value IS NULL THEN 'missing_value'
              WHEN number IS NULL THEN 'bad_value'
              WHEN NOT (abs(number) < 1e7 AND abs(k) <= 9999999999) THEN 'out_of_range'
              WHEN ts IS NULL THEN 'bad_time' END AS reason
  FROM scaled),
valid AS (
  SELECT c.sensor_id, c.fetched_at, c.page, c.pos, m.station_id, m.parameter_id,
         m.parameter_name AS parameter, m.unit, m.sensor_pos, c.ts,
         CAST(c.value_dec AS DECIMAL(10,4)) AS value
  FROM checked c JOIN monitored m USING (sensor_id)
  WHERE c.reason IS NULL AND m.station_id IN (SELECT station_id FROM stations)),
kept AS (
  SELECT v.* FROM valid v
  WHERE NOT EXISTS (SELECT 1 FROM valid w
                    WHERE w.station_id = v.station_id AND w.parameter_id = v.parameter_id
                      AND w.fetched_at < v.fetched_at AND w.ts > v.ts)),
facts AS (
  SELECT station_id, parameter_id, parameter, ts AS measurement_timestamp, value, unit, sensor_id
  FROM (SELECT k.*, row_number() OVER (PARTITION BY station_id, parameter, ts
                                       ORDER BY fetched_at DESC, sensor_pos DESC, page DESC, pos DESC) AS rn
        FROM kept k) WHERE rn = 1),
joined AS (
  SELECT f.*, s.station_name, l.locality_name, l.country_name
  FROM facts f JOIN stations s USING (station_id) JOIN loc l ON l.locality_name = s.locality_name)
