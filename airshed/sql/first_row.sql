-- with: _warehouse
SELECT station_id, parameter, measurement_timestamp, value, unit FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, parameter
                               ORDER BY measurement_timestamp DESC) AS rn FROM facts)
WHERE rn = 1
