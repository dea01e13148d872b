-- uses: weather_readings air_readings
SELECT *,
    len([n FOR n IN lost IF regexp_full_match(n, '-?\d+(\.\d+)?([eE][+-]?\d+)?')]) AS oversized,
    len(lost) > oversized OR (time_text IS NOT NULL AND measured_at IS NULL) AS unreadable,
    oversized > 0 AS too_large,
    measured_at::VARCHAR || coalesce(city, station_id::VARCHAR) AS reading_key
FROM (FROM weather_readings UNION ALL BY NAME FROM air_readings)
