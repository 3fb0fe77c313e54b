-- with: _warehouse
SELECT s.station_id, coalesce(ms.n, 0) AS sensors, coalesce(ms.n, 0) > 0 AS ok,
       coalesce(f.n, 0) AS loaded, coalesce(r.n, 0) AS rejected,
       coalesce(ms.mismatches, 0) AS unit_mismatches
FROM stations s
LEFT JOIN (SELECT station_id, count(*) AS n,
                  count(*) FILTER (WHERE sensor_unit IS NULL OR sensor_unit <> unit) AS mismatches
           FROM monitored GROUP BY ALL) ms USING (station_id)
LEFT JOIN (SELECT station_id, count(*) AS n FROM facts GROUP BY ALL) f USING (station_id)
LEFT JOIN (SELECT m.station_id, count(*) AS n FROM checked c JOIN monitored m USING (sensor_id)
           WHERE c.reason IS NOT NULL GROUP BY ALL) r USING (station_id)
