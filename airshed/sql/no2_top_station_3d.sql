-- with: _warehouse
SELECT locality, country, station, parameter, unit,
       sign(s) * ((2 * abs(s) + 100 * n) // (200 * n)) / 100.0 AS mean_value
FROM (SELECT *, rank() OVER (PARTITION BY locality, country ORDER BY s / n DESC) AS rnk
      FROM (SELECT locality_name AS locality, country_name AS country, station_name AS station,
                   parameter, unit, sum(CAST(value * 10000 AS BIGINT)) AS s, count(*) AS n
            FROM joined
            WHERE parameter = 'no2' AND measurement_timestamp >= TIMESTAMP '2025-06-28 00:00:00'
            GROUP BY ALL))
WHERE rnk = 1
