SELECT sensor_id, fetched_at, count(*) AS rows, CAST(count(DISTINCT page) AS INTEGER) AS pages,
       arg_min_null(period.datetimeFrom.utc, page * 1000 + pos) AS first_utc,
       arg_max_null(period.datetimeFrom.utc, page * 1000 + pos) AS last_utc
FROM measurement_records
GROUP BY ALL
