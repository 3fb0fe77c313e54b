-- with: _warehouse
SELECT station_id, sensor_id, parameter_id, parameter_name, unit, sensor_unit,
       (sensor_unit IS NULL OR sensor_unit <> unit) AS unit_mismatch
FROM monitored
