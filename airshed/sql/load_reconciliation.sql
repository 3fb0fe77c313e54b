-- with: _warehouse
, winners AS (
  SELECT * FROM (
    SELECT k.*, row_number() OVER (PARTITION BY station_id, parameter, ts
                                   ORDER BY fetched_at DESC, sensor_pos DESC, page DESC, pos DESC) AS rn
    FROM kept k) WHERE rn = 1)
SELECT strftime(fetched_at, '%Y-%m') AS month,
       CASE WHEN sensor_id NOT IN (SELECT sensor_id FROM monitored) THEN 'not_monitored'
            WHEN sensor_id NOT IN (SELECT sensor_id FROM monitored JOIN stations USING (station_id))
              THEN 'not_requested'
            WHEN reason IS NOT NULL THEN 'rejected'
            WHEN (sensor_id, fetched_at, page, pos) IN (SELECT (sensor_id, fetched_at, page, pos) FROM winners)
              THEN 'loaded'
            WHEN (sensor_id, fetched_at, page, pos) IN (SELECT (sensor_id, fetched_at, page, pos) FROM kept)
              THEN 'superseded'
            ELSE 'late' END AS outcome,
       count(*) AS readings
FROM checked GROUP BY ALL
