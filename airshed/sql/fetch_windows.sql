-- with: _warehouse
SELECT m.station_id, m.sensor_id, m.parameter_id,
       coalesce(w.wm, TIMESTAMP '2024-12-25 00:00:00') AS range_start,
       TIMESTAMP '2025-01-01 00:00:00' AS range_end
FROM monitored m
LEFT JOIN (SELECT station_id, parameter_id, max(ts) AS wm FROM valid
           WHERE fetched_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY ALL) w
  USING (station_id, parameter_id)
WHERE m.station_id IN (SELECT station_id FROM stations)
