-- with: _warehouse
, months AS (SELECT DISTINCT strftime(fetched_at, '%Y-%m') AS month FROM readings),
wrote AS (
  SELECT *, lag(value) OVER (PARTITION BY station_id, parameter, ts ORDER BY month) AS old FROM (
    SELECT k.*, strftime(fetched_at, '%Y-%m') AS month,
           row_number() OVER (PARTITION BY station_id, parameter, ts, strftime(fetched_at, '%Y-%m')
                              ORDER BY fetched_at DESC, sensor_pos DESC, page DESC, pos DESC) AS rn
    FROM kept k) WHERE rn = 1)
SELECT month,
       (SELECT count(*) FROM wrote w WHERE w.month = m.month) AS staged,
       (SELECT count(DISTINCT (parameter, CAST(ts AS DATE))) FROM wrote w
        WHERE w.month = m.month AND old IS DISTINCT FROM value) AS partitions,
       (SELECT count(*) FROM checked c
        WHERE strftime(c.fetched_at, '%Y-%m') = m.month AND reason IS NOT NULL AND sensor_id IN (
          SELECT sensor_id FROM monitored JOIN stations USING (station_id))) AS rejects,
       month < (SELECT max(month) FROM months) AS finished
FROM months m
