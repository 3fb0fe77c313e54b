-- with: _warehouse
SELECT locality_name AS locality, country_name AS country, parameter, unit,
       string_agg(day, ', ' ORDER BY day) AS exceedance_days, count(*) AS day_count
FROM (SELECT DISTINCT locality_name, country_name, parameter, unit,
             strftime(measurement_timestamp, '%Y-%m-%d') AS day
      FROM joined WHERE parameter = 'pm25' AND value > 25)
GROUP BY ALL
