-- with: _warehouse
SELECT station_id, parameter, measurement_timestamp, value, unit FROM facts
