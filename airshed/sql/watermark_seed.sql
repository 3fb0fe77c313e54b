-- with: _warehouse
SELECT s.station_id, m.parameter_id, CAST(NULL AS TIMESTAMP) AS last_updated_at
FROM stations s CROSS JOIN monitor_config m
