-- with: _warehouse
, measured AS (
  SELECT station_id, parameter, epoch(measurement_timestamp)::BIGINT // 3600 AS h,
         CAST(sum(value) AS DOUBLE) / count(*) AS v
  FROM facts GROUP BY ALL),
ends AS (SELECT station_id, parameter, min(h) AS lo, max(h) AS hi FROM measured GROUP BY ALL),
grid AS (SELECT station_id, parameter, unnest(generate_series(lo, hi)) AS h FROM ends),
near AS (
  SELECT g.station_id, g.parameter, g.h, p.h AS h0, p.v AS v0, n.h AS h1, n.v AS v1
  FROM grid g
  ASOF JOIN measured p ON p.station_id = g.station_id AND p.parameter = g.parameter AND p.h <= g.h
  ASOF JOIN measured n ON n.station_id = g.station_id AND n.parameter = g.parameter AND n.h >= g.h)
SELECT station_id, parameter, to_timestamp(h * 3600) AS hour,
       CASE WHEN h = h0 THEN v0 ELSE v0 + (v1 - v0) * (h - h0) / (h1 - h0) END AS value,
       h = h0 AS measured, CASE WHEN h = h0 THEN 0 ELSE h1 - h0 - 1 END AS gap_hours
FROM near
