-- with: _warehouse
SELECT s.request_id, m.station_id, m.country_id, m.fetched_at, m.page, m.pos
FROM matched m JOIN skeys s ON s.country_id = m.country_id AND s.lkey = m.lkey
