-- with: _warehouse
SELECT DISTINCT value, number, CASE WHEN abs(number) < 1e7 AND abs(k) <= 9999999999
  THEN CAST(CAST(CAST(k AS BIGINT) AS DECIMAL(18,0)) / 10000 AS DECIMAL(10,4)) END AS rounded
FROM scaled
