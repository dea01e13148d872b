-- uses: weather_readings
SELECT response_id, measured_at, country, city, latitude, longitude, temperature, humidity,
    precipitation, wind_speed, weather_code, execution_id, loaded_at
FROM weather_readings
WHERE fits
