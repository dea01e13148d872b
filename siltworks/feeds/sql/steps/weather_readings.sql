-- uses: feed_calls
-- `lost` lists the numbers that are present but give a null column.
SELECT
    response_id, feed, run_ts, execution_id, run_ts AS loaded_at, time_text,
    city, measured_at, country_code AS country,
    try_cast(written[1] AS DECIMAL(10, 6)) AS latitude,
    try_cast(written[2] AS DECIMAL(10, 6)) AS longitude,
    try_cast(written[3] AS DECIMAL(5, 2)) AS temperature,
    try_cast(written[4] AS DECIMAL(5, 2)) AS humidity,
    try_cast(written[5] AS DECIMAL(7, 2)) AS precipitation,
    try_cast(written[6] AS DECIMAL(6, 2)) AS wind_speed,
    try_cast(written[7] AS INTEGER) AS weather_code,
    [latitude, longitude, temperature, humidity, precipitation, wind_speed, weather_code] AS typed,
    [written[i] FOR i IN range(1, 8) IF written[i] IS NOT NULL AND typed[i] IS NULL] AS lost,
    time_text IS NULL AS missing_key,
    length(city) > 100 OR length(country_code) > 100 AS too_long,
    measured_at IS NOT NULL AND len(lost) = 0 AND NOT too_long AS fits
FROM (
    SELECT *, doc ->> [
        '$.latitude', '$.longitude', '$.current.temperature_2m', '$.current.relative_humidity_2m',
        '$.current.precipitation', '$.current.wind_speed_10m', '$.current.weather_code'
    ] AS written
    FROM feed_calls
    WHERE feed = 'weather' AND outcome = 'reading'
)
