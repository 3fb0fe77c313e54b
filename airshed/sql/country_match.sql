-- with: _warehouse
SELECT request_id, country_id, country_code, country_name, error FROM cmatch
