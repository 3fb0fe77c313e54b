-- with: _warehouse
SELECT c.sensor_id, c.fetched_at, c.page, c.pos, m.station_id, m.parameter_name AS parameter,
       m.unit, c.ts AS measurement_timestamp, CAST(c.value_dec AS DECIMAL(10,4)) AS value
FROM checked c JOIN monitored m USING (sensor_id)
WHERE c.reason IS NULL
