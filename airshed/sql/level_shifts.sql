-- with: _warehouse
, splits AS (
  SELECT station_id, parameter, measurement_timestamp AS shift_at,
         row_number() OVER w - 1 AS k, count(*) OVER s AS n,
         sum((value * 10000)::BIGINT) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
         sum((value * 10000)::BIGINT) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS after,
         var_pop(value::DOUBLE) OVER s * count(*) OVER s AS deviation,
         min(value) OVER s < max(value) OVER s AS varied
  FROM facts WINDOW w AS (PARTITION BY station_id, parameter ORDER BY measurement_timestamp),
                    s AS (PARTITION BY station_id, parameter)),
means AS (
  SELECT *, before::DOUBLE / (k * 10000) AS mean_before, after::DOUBLE / ((n - k) * 10000) AS mean_after
  FROM splits WHERE k >= 168 AND n - k >= 168 AND varied),
scored AS (
  SELECT *, k * (n - k) / n * (mean_before - mean_after) ** 2 AS gain
  FROM means)
SELECT station_id, parameter, shift_at, mean_before, mean_after, gain / deviation AS explained
FROM (SELECT *, row_number() OVER (PARTITION BY station_id, parameter ORDER BY round(gain, 9) DESC, shift_at) AS rn
      FROM scored)
WHERE rn = 1
