-- The distinct successful country responses whose body is a JSON array.
SELECT DISTINCT response_id, run_ts, execution_id, field_set, region_name, body
FROM country_responses
WHERE ok AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END
