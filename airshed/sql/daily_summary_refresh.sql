-- with: _warehouse
SELECT f.station_id, f.parameter, CAST(f.measurement_timestamp AS DATE) AS day, count(*) AS readings,
       CAST(count(DISTINCT hour(f.measurement_timestamp)) AS INT) AS hours,
       CAST(sum(f.value) AS DOUBLE) / count(*) AS mean_value, min(f.value) AS min_value,
       max(f.value) AS max_value, bool_or(e.value IS DISTINCT FROM f.value) AS refreshed
FROM facts f LEFT JOIN (
  SELECT k.*, row_number() OVER (PARTITION BY station_id, parameter, ts
                                 ORDER BY fetched_at DESC, sensor_pos DESC, page DESC, pos DESC) AS rn
  FROM kept k WHERE fetched_at < TIMESTAMPTZ '2025-01-01 00:00:00+00') e
ON e.rn = 1 AND e.station_id = f.station_id AND e.parameter = f.parameter AND e.ts = f.measurement_timestamp
GROUP BY ALL
