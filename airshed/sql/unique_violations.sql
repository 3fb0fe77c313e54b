WITH cat AS (SELECT DISTINCT ON (fetched_at, page, pos) * FROM country_catalog),
keyed AS (
  SELECT fetched_at, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value FROM cat WHERE id IS NOT NULL
  UNION ALL SELECT fetched_at, 'code', code FROM cat WHERE code IS NOT NULL
  UNION ALL SELECT fetched_at, 'code_name', code || '|' || name FROM cat
            WHERE code IS NOT NULL AND name IS NOT NULL)
SELECT fetched_at, key_name, key_value, count(*) AS n FROM keyed GROUP BY ALL HAVING count(*) > 1
