-- uses: air_readings
SELECT station_id, measured_at, city_name, country_code, latitude, longitude, aqi,
    dominant_pollutant, pm25, pm10, o3, no2, so2, co, temperature, humidity, pressure, wind_speed,
    execution_id, loaded_at,
    CASE WHEN id IS NOT NULL THEN 'KEEP' WHEN count(id) OVER by_key > 0 THEN 'UPDATE' ELSE 'INSERT'
    END AS operation
FROM (FROM air_history UNION ALL BY NAME FROM air_readings WHERE fits)
WINDOW by_key AS (PARTITION BY station_id, measured_at)
QUALIFY row_number() OVER (by_key ORDER BY response_id DESC NULLS LAST) = 1
