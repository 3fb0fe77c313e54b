-- with: _warehouse
SELECT station_id, fetched_at, CAST(idx AS INTEGER) AS idx, e.id AS sensor_id,
       e.parameter.id AS parameter_id, e.parameter.name AS parameter_name,
       e.parameter.units AS units
FROM entries
