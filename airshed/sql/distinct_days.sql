-- with: _warehouse
SELECT DISTINCT locality_name AS locality, country_name AS country, parameter, unit,
       CAST(measurement_timestamp AS DATE) AS day
FROM joined
