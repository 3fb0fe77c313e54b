-- with: _warehouse
SELECT s.station_id, m.parameter_id, max(f.measurement_timestamp) AS last_updated_at
FROM stations s CROSS JOIN monitor_config m
LEFT JOIN facts f ON f.station_id = s.station_id AND f.parameter_id = m.parameter_id
GROUP BY ALL
