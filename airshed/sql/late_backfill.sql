-- with: _warehouse
SELECT c.station_id, c.parameter, c.ts AS measurement_timestamp, f.value AS old_value, c.value FROM (
  SELECT v.*, row_number() OVER (PARTITION BY station_id, parameter, ts
                                 ORDER BY fetched_at DESC, sensor_pos DESC, page DESC, pos DESC) AS rn
  FROM valid v) c
LEFT JOIN facts f ON f.station_id = c.station_id AND f.parameter = c.parameter AND f.measurement_timestamp = c.ts
WHERE c.rn = 1 AND f.value IS DISTINCT FROM c.value
