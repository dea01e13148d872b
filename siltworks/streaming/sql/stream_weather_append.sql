-- uses: weather_readings
SELECT city, measured_at, country, latitude, longitude, temperature, humidity, precipitation,
    wind_speed, weather_code, execution_id, loaded_at
FROM (FROM weather_history UNION ALL BY NAME FROM weather_readings WHERE fits)
QUALIFY row_number() OVER (PARTITION BY city, measured_at ORDER BY response_id NULLS FIRST) = 1
