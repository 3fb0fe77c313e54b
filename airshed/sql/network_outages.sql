-- with: _warehouse
-- Counts the silent stations anew at every midnight and at every start of a gap.
, gaps AS (
  SELECT s.provider_name AS provider, g.parameter, g.ts AS lo, coalesce(g.next_ts, TIMESTAMP '2025-07-01') AS hi
  FROM (SELECT station_id, parameter, measurement_timestamp::TIMESTAMP AS ts,
               lead(measurement_timestamp::TIMESTAMP) OVER (PARTITION BY station_id, parameter
                                                            ORDER BY measurement_timestamp) AS next_ts
        FROM facts) g JOIN stations s USING (station_id)
  WHERE coalesce(g.next_ts, TIMESTAMP '2025-07-01') > g.ts + INTERVAL 2 HOURS),
networks AS (SELECT provider, parameter, min(lo) AS first, max(hi) AS last FROM gaps GROUP BY ALL),
instants AS (
  SELECT provider, parameter, lo AS at FROM gaps
  UNION
  SELECT provider, parameter, unnest(generate_series(date_trunc('day', first), last, INTERVAL 1 DAY)) FROM networks),
counted AS (
  SELECT i.provider, i.parameter, i.at, count(*) AS silent
  FROM instants i JOIN gaps g ON g.provider IS NOT DISTINCT FROM i.provider AND g.parameter = i.parameter
                             AND g.lo <= i.at AND i.at < g.hi
  GROUP BY ALL),
reporting AS (
  SELECT s.provider_name AS provider, f.parameter, count(DISTINCT f.station_id) AS stations
  FROM facts f JOIN stations s USING (station_id) GROUP BY ALL)
SELECT c.provider, c.parameter, c.at::DATE AS day, max(c.silent) AS silent,
       timezone('UTC', arg_min(c.at, (-c.silent, c.at))) AS peak_from, any_value(r.stations) AS stations
FROM counted c JOIN reporting r ON r.provider IS NOT DISTINCT FROM c.provider AND r.parameter = c.parameter
GROUP BY c.provider, c.parameter, c.at::DATE
