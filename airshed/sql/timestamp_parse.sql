SELECT utc, instant, strftime(instant, '%Y-%m-%d') AS day FROM (
  SELECT DISTINCT period.datetimeFrom.utc AS utc FROM measurement_records)
, LATERAL (SELECT CASE WHEN regexp_full_match(utc,
      '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})')
    THEN timezone('UTC', try_strptime(regexp_replace(utc, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z'))
    END AS instant)
