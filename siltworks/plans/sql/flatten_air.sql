-- uses: air_readings
SELECT response_id, measured_at, station_id, city_name, country_code, latitude, longitude, aqi,
    dominant_pollutant, pm25, pm10, o3, no2, so2, co, temperature, humidity, pressure, wind_speed,
    execution_id, loaded_at
FROM air_readings
WHERE fits
