-- with: _warehouse
-- Each day's report is worked out anew from the readings landed by then.
, pm25 AS (SELECT *, ts::TIMESTAMP AS t FROM valid WHERE parameter = 'pm25'),
days AS (
  SELECT unnest(generate_series(date_trunc('day', min(t)), TIMESTAMP '2025-07-01', INTERVAL 1 DAY)) AS d FROM pm25),
versions AS (
  SELECT d, p.station_id, p.t, arg_max(value, (fetched_at, sensor_pos, page, pos)) AS actual,
         arg_max(value, (fetched_at, sensor_pos, page, pos)) FILTER (
           fetched_at <= d AND NOT EXISTS (
             SELECT 1 FROM pm25 w WHERE w.station_id = p.station_id AND w.fetched_at < p.fetched_at AND w.t > p.t)) AS shown
  FROM days JOIN pm25 p ON p.t BETWEEN d - INTERVAL 7 DAYS AND d
  GROUP BY ALL),
sums AS (
  SELECT d, l.locality_name AS locality, l.country_name AS country,
         sum((shown * 10000)::BIGINT) AS s, count(shown) AS n, sum((actual * 10000)::BIGINT) AS s2, count(*) AS n2
  FROM versions JOIN stations USING (station_id) JOIN loc l USING (locality_name) GROUP BY ALL),
means AS (
  SELECT d::DATE AS day, locality, country,
         CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) + 100 * n) // (200 * n)) / 100.0 END AS shown,
         sign(s2) * ((2 * abs(s2) + 100 * n2) // (200 * n2)) / 100.0 AS actual
  FROM sums)
SELECT * FROM means WHERE shown IS DISTINCT FROM actual
