-- with: _warehouse
, rejects AS (
  SELECT 'readings' AS source, CAST(fetched_at AS DATE) AS day, reason FROM checked WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'stations', CAST(fetched_at AS DATE), unnest([
      CASE WHEN station_id IS NULL THEN 'null_station_id' END,
      CASE WHEN station_name IS NULL THEN 'null_name' END,
      CASE WHEN length(station_name) > 300 THEN 'name_too_long' END,
      CASE WHEN length(provider_name) > 200 THEN 'provider_too_long' END,
      CASE WHEN latitude < -90 OR latitude > 90 THEN 'latitude_out_of_range' END,
      CASE WHEN longitude < -180 OR longitude > 180 THEN 'longitude_out_of_range' END]) FROM flat),
landed AS (
  SELECT 'readings' AS source, CAST(fetched_at AS DATE) AS day, count(*) AS landed FROM readings GROUP BY ALL
  UNION ALL
  SELECT 'stations', CAST(fetched_at AS DATE), count(*) FROM recs GROUP BY ALL)
SELECT source, day, reason, count(*) AS rejected, any_value(landed) AS landed
FROM rejects JOIN landed USING (source, day) WHERE reason IS NOT NULL GROUP BY source, day, reason
