-- with: _warehouse
SELECT lkey AS name, count(DISTINCT country_id) AS countries, count(DISTINCT ltext) AS spellings,
       max(latest_country) AS kept_country
FROM (SELECT s.*, first_value(country_name) OVER (PARTITION BY lkey
                      ORDER BY requested_at DESC, request_id DESC) AS latest_country
      FROM skeys s
      WHERE EXISTS (SELECT 1 FROM matched m WHERE m.country_id = s.country_id AND m.lkey = s.lkey))
GROUP BY lkey
HAVING count(DISTINCT country_id) > 1 OR count(DISTINCT ltext) > 1
