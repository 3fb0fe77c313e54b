-- with: _warehouse
SELECT station_id, parameter, measurement_timestamp, value, unit FROM facts
WHERE parameter = 'no2' AND measurement_timestamp >= TIMESTAMP '2025-06-28 00:00:00'
