-- with: _warehouse
SELECT country_id, fetched_at, page, pos, station_id, station_name, provider_name
FROM flat WHERE country_id = 47 AND provider_name IS NULL
