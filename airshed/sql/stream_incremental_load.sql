-- with: _warehouse
SELECT station_id, parameter, ts AS measurement_timestamp, value, unit FROM (
  SELECT v.*, row_number() OVER (PARTITION BY station_id, parameter, ts
                                 ORDER BY fetched_at DESC, sensor_pos DESC, page DESC, pos DESC) AS rn
  FROM valid v)
WHERE rn = 1
