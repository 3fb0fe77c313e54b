-- with: _warehouse
SELECT c.sensor_id, c.fetched_at, c.page, c.pos, m.station_id, m.parameter_name AS parameter,
       c.ts AS measurement_timestamp, CAST(c.value_dec AS DECIMAL(10,4)) AS value
FROM checked c JOIN monitored m USING (sensor_id)
JOIN (SELECT m.station_id, m.sensor_id,
             coalesce(w.wm, TIMESTAMP '2024-12-25 00:00:00') AS range_start,
             TIMESTAMP '2025-01-01 00:00:00' AS range_end
      FROM monitored m
      LEFT JOIN (SELECT station_id, parameter_id, max(ts) AS wm FROM valid
                 WHERE fetched_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY ALL) w
        USING (station_id, parameter_id)
      WHERE m.station_id IN (SELECT station_id FROM stations)) win
  ON win.sensor_id = c.sensor_id AND win.station_id = m.station_id
WHERE c.reason IS NULL AND c.ts BETWEEN win.range_start AND win.range_end
