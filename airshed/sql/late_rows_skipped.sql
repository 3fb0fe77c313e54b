-- with: _warehouse
SELECT v.sensor_id, v.fetched_at, v.page, v.pos, v.station_id, v.ts AS measurement_timestamp,
       max(w.ts) AS watermark,
       max(epoch_us(w.ts)) // 1000000 - epoch_us(v.ts) // 1000000 AS lag
FROM valid v JOIN valid w
  ON w.station_id = v.station_id AND w.parameter_id = v.parameter_id
 AND w.fetched_at < v.fetched_at AND w.ts > v.ts
GROUP BY v.sensor_id, v.fetched_at, v.page, v.pos, v.station_id, v.ts
