-- with: _warehouse
SELECT DISTINCT station_id, 'exists' AS reason FROM flat
WHERE station_id IS NOT NULL AND fetched_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  AND station_id IN (SELECT station_id FROM flat
                     WHERE fetched_at < TIMESTAMPTZ '2024-07-01 00:00:00+00')
