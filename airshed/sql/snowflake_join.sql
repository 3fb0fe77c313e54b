-- with: _warehouse
SELECT station_id, parameter, measurement_timestamp, value, unit, station_name, locality_name,
       country_name
FROM joined
