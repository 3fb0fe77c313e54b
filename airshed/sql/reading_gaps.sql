-- with: _warehouse
SELECT station_id, parameter, measurement_timestamp AS gap_start, next_ts AS gap_end FROM (
  SELECT *, lead(measurement_timestamp) OVER (PARTITION BY station_id, parameter
                                              ORDER BY measurement_timestamp) AS next_ts
  FROM facts)
WHERE coalesce(next_ts, TIMESTAMPTZ '2025-07-01 00:00:00+00') > measurement_timestamp + INTERVAL 2 HOURS
