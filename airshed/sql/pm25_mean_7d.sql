-- with: _warehouse
-- Exact decimal mean rounded half away from zero, in integer arithmetic on 10^-4 units.
SELECT locality_name AS locality, country_name AS country, parameter, unit,
       sign(s) * ((2 * abs(s) + 100 * n) // (200 * n)) / 100.0 AS mean_value
FROM (SELECT locality_name, country_name, parameter, unit,
             sum(CAST(value * 10000 AS BIGINT)) AS s, count(*) AS n
      FROM joined
      WHERE parameter = 'pm25' AND measurement_timestamp >= TIMESTAMP '2025-06-24 00:00:00'
      GROUP BY ALL)
