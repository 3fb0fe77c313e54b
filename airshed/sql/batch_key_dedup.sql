-- with: _warehouse
SELECT station_id, parameter, ts AS measurement_timestamp, value, n - 1 AS duplicates FROM (
  SELECT v.*, row_number() OVER (PARTITION BY station_id, parameter, ts
                                 ORDER BY fetched_at DESC, sensor_pos DESC, page DESC, pos DESC) AS rn,
         count(*) OVER (PARTITION BY station_id, parameter, ts) AS n
  FROM valid v WHERE CAST(timezone('UTC', fetched_at) AS DATE) = DATE '2024-07-08')
WHERE rn = 1
