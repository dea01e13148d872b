-- uses: new_air
WITH remaining AS (
    FROM air_readings
    WHERE execution_id NOT IN (
        SELECT execution_id FROM new_air ORDER BY run_ts, execution_id LIMIT 1)
    QUALIFY bool_and(fits) OVER (PARTITION BY run_ts, execution_id)
), appended AS (
    FROM remaining ANTI JOIN air_history USING (station_id, measured_at)
    QUALIFY row_number() OVER (PARTITION BY station_id, measured_at ORDER BY response_id) = 1
)
SELECT station_id, measured_at, city_name, country_code, latitude, longitude, aqi,
    dominant_pollutant, pm25, pm10, o3, no2, so2, co, temperature, humidity, pressure, wind_speed,
    execution_id, loaded_at
FROM (FROM air_history UNION ALL BY NAME FROM appended)
