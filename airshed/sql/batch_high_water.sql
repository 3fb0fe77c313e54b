-- with: _warehouse
SELECT station_id, parameter_id, max(measurement_timestamp) AS max_timestamp, count(*) AS rows
FROM facts GROUP BY ALL
