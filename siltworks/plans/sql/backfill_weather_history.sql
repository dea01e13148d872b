-- uses: weather_readings
SELECT city, measured_at, country, latitude, longitude, temperature, humidity, precipitation,
    wind_speed, weather_code, execution_id, loaded_at,
    CASE WHEN id IS NOT NULL THEN 'KEEP' WHEN count(id) OVER by_key > 0 THEN 'UPDATE' ELSE 'INSERT'
    END AS operation
FROM (FROM weather_history UNION ALL BY NAME FROM weather_readings WHERE fits)
WINDOW by_key AS (PARTITION BY city, measured_at)
QUALIFY row_number() OVER (by_key ORDER BY response_id DESC NULLS LAST) = 1
