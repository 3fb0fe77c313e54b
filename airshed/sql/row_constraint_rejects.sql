-- with: _warehouse
SELECT country_id, fetched_at, page, pos, station_id, reasons FROM (
  SELECT *, list_filter([
      CASE WHEN station_id IS NULL THEN 'null_station_id' END,
      CASE WHEN station_name IS NULL THEN 'null_name' END,
      CASE WHEN length(station_name) > 300 THEN 'name_too_long' END,
      CASE WHEN length(provider_name) > 200 THEN 'provider_too_long' END,
      CASE WHEN latitude < -90 OR latitude > 90 THEN 'latitude_out_of_range' END,
      CASE WHEN longitude < -180 OR longitude > 180 THEN 'longitude_out_of_range' END],
    lambda x: x IS NOT NULL) AS reasons
  FROM flat)
WHERE len(reasons) > 0
