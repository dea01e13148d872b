-- uses: new_air
WITH offered AS (
    SELECT *, bool_and(fits) OVER (PARTITION BY run_ts, execution_id) AS all_fit
    FROM air_readings
)
SELECT station_id, measured_at, r.response_id, r.execution_id,
    CASE
        WHEN NOT all_fit THEN 'run_failed'
        WHEN h.response_id IS NULL THEN 'already_stored'
        ELSE 'earlier_response'
    END AS reason,
    h.response_id AS held_by,
    CASE WHEN h.station_id IS NOT NULL THEN list_filter([
        if(r.city_name IS DISTINCT FROM h.city_name, 'city_name', NULL),
        if(r.country_code IS DISTINCT FROM h.country_code, 'country_code', NULL),
        if(r.latitude IS DISTINCT FROM h.latitude, 'latitude', NULL),
        if(r.longitude IS DISTINCT FROM h.longitude, 'longitude', NULL),
        if(r.aqi IS DISTINCT FROM h.aqi, 'aqi', NULL),
        if(r.dominant_pollutant IS DISTINCT FROM h.dominant_pollutant, 'dominant_pollutant', NULL),
        if(r.pm25 IS DISTINCT FROM h.pm25, 'pm25', NULL),
        if(r.pm10 IS DISTINCT FROM h.pm10, 'pm10', NULL),
        if(r.o3 IS DISTINCT FROM h.o3, 'o3', NULL),
        if(r.no2 IS DISTINCT FROM h.no2, 'no2', NULL),
        if(r.so2 IS DISTINCT FROM h.so2, 'so2', NULL),
        if(r.co IS DISTINCT FROM h.co, 'co', NULL),
        if(r.temperature IS DISTINCT FROM h.temperature, 'temperature', NULL),
        if(r.humidity IS DISTINCT FROM h.humidity, 'humidity', NULL),
        if(r.pressure IS DISTINCT FROM h.pressure, 'pressure', NULL),
        if(r.wind_speed IS DISTINCT FROM h.wind_speed, 'wind_speed', NULL)
    ], lambda name: name IS NOT NULL) END AS differs_in
FROM offered r
LEFT JOIN (FROM air_history UNION ALL BY NAME FROM new_air) h USING (station_id, measured_at)
WHERE r.fits AND r.response_id IS DISTINCT FROM h.response_id
