SELECT sensor_id, fetched_at, CAST(max(page) AS INTEGER) AS pages, CAST(sum(n) AS BIGINT) AS rows,
       (min(page) = 1 AND count(*) = max(page)
        AND bool_and(page = last OR (n = 200 AND lo = 0 AND hi = 199))
        AND max(CASE WHEN page = last THEN n END) < 200) AS complete,
       CAST(sum(n) // 200 + 1 AS BIGINT) AS requests
FROM (SELECT *, max(page) OVER (PARTITION BY sensor_id, fetched_at) AS last
      FROM (SELECT sensor_id, fetched_at, page, count(*) AS n, min(pos) AS lo, max(pos) AS hi
            FROM (SELECT DISTINCT ON (sensor_id, fetched_at, page, pos) * FROM measurement_records)
            GROUP BY ALL))
GROUP BY sensor_id, fetched_at
