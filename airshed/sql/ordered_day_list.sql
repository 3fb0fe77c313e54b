-- with: _warehouse
SELECT station_id, parameter, string_agg(day, ', ' ORDER BY day) AS days, count(*) AS day_count
FROM (SELECT DISTINCT station_id, parameter, strftime(measurement_timestamp, '%Y-%m-%d') AS day
      FROM facts)
GROUP BY ALL
