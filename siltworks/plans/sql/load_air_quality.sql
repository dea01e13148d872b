-- uses: new_air
SELECT station_id, measured_at, city_name, country_code, latitude, longitude, aqi,
    dominant_pollutant, pm25, pm10, o3, no2, so2, co, temperature, humidity, pressure, wind_speed,
    execution_id, loaded_at
FROM (FROM air_history UNION ALL BY NAME FROM new_air)
