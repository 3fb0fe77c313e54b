-- with: _warehouse
, texts AS (
  SELECT m.*, regexp_replace(locality, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS ltext
  FROM cmatch m),
owner AS (
  SELECT DISTINCT ON (country_code) country_code, country_id AS owner_id FROM cmatch
  WHERE error IS NULL AND length(country_code) <= 20 AND length(country_name) <= 150
  ORDER BY country_code, requested_at, request_id)
SELECT request_id, reasons FROM (
  SELECT request_id, list_filter([
      CASE error WHEN 'not_found' THEN 'country_not_found' WHEN 'invalid_record' THEN 'country_invalid' END,
      CASE WHEN error IS NULL AND length(t.country_code) > 20 THEN 'country_code_too_long' END,
      CASE WHEN error IS NULL AND length(country_name) > 150 THEN 'country_name_too_long' END,
      CASE WHEN error IS NULL AND owner_id <> country_id THEN 'country_code_taken' END,
      CASE WHEN coalesce(ltext, '') = '' THEN 'locality_missing' END,
      CASE WHEN length(ltext) > 300 THEN 'locality_too_long' END], lambda x: x IS NOT NULL) AS reasons
  FROM texts t LEFT JOIN owner o ON o.country_code = t.country_code)
WHERE len(reasons) > 0
