-- with: _warehouse
SELECT m.parameter_name, m.sensor_unit, count(*) AS sensors, CAST(coalesce(sum(f.n), 0) AS BIGINT) AS facts
FROM monitored m
LEFT JOIN (SELECT station_id, sensor_id, count(*) AS n FROM facts GROUP BY ALL) f
  USING (station_id, sensor_id)
WHERE (m.sensor_unit IS NULL OR m.sensor_unit <> m.unit)
  AND m.station_id IN (SELECT station_id FROM stations)
GROUP BY m.parameter_name, m.sensor_unit
