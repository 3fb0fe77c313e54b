-- with: _warehouse
SELECT station_id, parameter, n, s / n / 10000.0 AS mean_exact,
       sign(s) * ((2 * abs(s) + 100 * n) // (200 * n)) / 100.0 AS mean_2dp
FROM (SELECT station_id, parameter, count(*) AS n, sum(CAST(value * 10000 AS BIGINT)) AS s
      FROM facts GROUP BY ALL)
