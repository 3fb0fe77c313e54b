-- with: _warehouse
SELECT locality, country, station, unit, s / n / 10000.0 AS mean_value,
       CAST(rank() OVER (PARTITION BY locality, country ORDER BY s / n DESC) AS INTEGER) AS rnk
FROM (SELECT locality_name AS locality, country_name AS country, station_name AS station, unit,
             sum(CAST(value * 10000 AS BIGINT)) AS s, count(*) AS n
      FROM joined WHERE parameter = 'no2' GROUP BY ALL)
