-- uses: stations
SELECT request_id, station_id, measured_at, city_name, country_code, aqi, dominant_pollutant, pm25
FROM lookup_requests
JOIN stations USING (station_id)
WHERE kind = 'station'
