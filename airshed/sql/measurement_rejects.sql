-- with: _warehouse
SELECT sensor_id, fetched_at, page, pos, value, reason FROM checked WHERE reason IS NOT NULL
