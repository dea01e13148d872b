-- uses: search_terms stations
SELECT request_id, station_id, city_name, aqi, measured_at
FROM search_terms
JOIN stations ON contains(lower(city_name), term)
WHERE kind = 'keyword'
