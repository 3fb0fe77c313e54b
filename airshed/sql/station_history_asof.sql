-- with: _warehouse
SELECT station_id, parameter, measurement_timestamp, value, fetched_at AS listed_at, station_name,
       provider_name, latitude, longitude
FROM (SELECT f.station_id, f.parameter, f.measurement_timestamp, f.value, h.fetched_at, h.station_name,
             h.provider_name, h.latitude, h.longitude,
             row_number() OVER (
               PARTITION BY f.station_id, f.parameter, f.measurement_timestamp
               ORDER BY h.fetched_at <= f.measurement_timestamp DESC,
                        CASE WHEN h.fetched_at <= f.measurement_timestamp THEN h.fetched_at END DESC,
                        h.fetched_at, h.page DESC, h.pos DESC, h.country_id DESC) AS rn
      FROM facts f JOIN passing h USING (station_id))
WHERE rn = 1
