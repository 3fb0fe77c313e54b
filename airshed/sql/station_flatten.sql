-- with: _warehouse
SELECT country_id, fetched_at, page, pos, station_id, station_name, provider_name, latitude,
       longitude, locality
FROM flat
