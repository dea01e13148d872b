-- uses: new_weather
SELECT city, measured_at, country, latitude, longitude, temperature, humidity, precipitation,
    wind_speed, weather_code, execution_id, loaded_at
FROM (FROM weather_history UNION ALL BY NAME FROM new_weather)
