-- uses: new_weather
WITH offered AS (
    SELECT *, bool_and(fits) OVER (PARTITION BY run_ts, execution_id) AS all_fit
    FROM weather_readings
)
SELECT city, measured_at, r.response_id, r.execution_id,
    CASE
        WHEN NOT all_fit THEN 'run_failed'
        WHEN h.response_id IS NULL THEN 'already_stored'
        ELSE 'earlier_response'
    END AS reason,
    h.response_id AS held_by,
    CASE WHEN h.city IS NOT NULL THEN list_filter([
        if(r.country IS DISTINCT FROM h.country, 'country', NULL),
        if(r.latitude IS DISTINCT FROM h.latitude, 'latitude', NULL),
        if(r.longitude IS DISTINCT FROM h.longitude, 'longitude', NULL),
        if(r.temperature IS DISTINCT FROM h.temperature, 'temperature', NULL),
        if(r.humidity IS DISTINCT FROM h.humidity, 'humidity', NULL),
        if(r.precipitation IS DISTINCT FROM h.precipitation, 'precipitation', NULL),
        if(r.wind_speed IS DISTINCT FROM h.wind_speed, 'wind_speed', NULL),
        if(r.weather_code IS DISTINCT FROM h.weather_code, 'weather_code', NULL)
    ], lambda name: name IS NOT NULL) END AS differs_in
FROM offered r
LEFT JOIN (FROM weather_history UNION ALL BY NAME FROM new_weather) h USING (city, measured_at)
WHERE r.fits AND r.response_id IS DISTINCT FROM h.response_id
