-- uses: feed_calls
-- `lost` lists the values that are present but give a null column.
SELECT
    response_id, feed, run_ts, execution_id, run_ts AS loaded_at, time_text,
    measured_at, country_code,
    doc ->> '$.data.city.name' AS city_name,
    doc ->> '$.data.dominentpol' AS dominant_pollutant,
    try_cast(written[1] AS BIGINT) AS station_id,
    try_cast(written[2] AS INTEGER) AS aqi,
    try_cast(written[3] AS DECIMAL(10, 6)) AS latitude,
    try_cast(written[4] AS DECIMAL(10, 6)) AS longitude,
    try_cast(written[5] AS DECIMAL(10, 2)) AS pm25,
    try_cast(written[6] AS DECIMAL(10, 2)) AS pm10,
    try_cast(written[7] AS DECIMAL(10, 2)) AS o3,
    try_cast(written[8] AS DECIMAL(10, 2)) AS no2,
    try_cast(written[9] AS DECIMAL(10, 2)) AS so2,
    try_cast(written[10] AS DECIMAL(10, 2)) AS co,
    try_cast(written[11] AS DECIMAL(5, 2)) AS temperature,
    try_cast(written[12] AS DECIMAL(5, 2)) AS humidity,
    try_cast(written[13] AS DECIMAL(7, 2)) AS pressure,
    try_cast(written[14] AS DECIMAL(6, 2)) AS wind_speed,
    [
        station_id, aqi, latitude, longitude, pm25, pm10, o3, no2, so2, co,
        temperature, humidity, pressure, wind_speed
    ] AS typed,
    [written[i] FOR i IN range(1, 15) IF written[i] IS NOT NULL AND typed[i] IS NULL] || [
        kind FOR kind IN json_type(doc, ['$.data.city.name', '$.data.dominentpol'])
        IF kind IN ('OBJECT', 'ARRAY')
    ] AS lost,
    written[1] IS NULL AS missing_key,
    (length(city_name) > 100 OR length(country_code) > 2 OR length(dominant_pollutant) > 10)
        IS TRUE AS too_long,
    measured_at IS NOT NULL AND len(lost) = 0 AND NOT missing_key AND NOT too_long AS fits
FROM (
    SELECT *, doc ->> [
        '$.data.idx', '$.data.aqi', '$.data.city.geo[0]', '$.data.city.geo[1]',
        '$.data.iaqi.pm25.v', '$.data.iaqi.pm10.v', '$.data.iaqi.o3.v', '$.data.iaqi.no2.v',
        '$.data.iaqi.so2.v', '$.data.iaqi.co.v', '$.data.iaqi.t.v', '$.data.iaqi.h.v',
        '$.data.iaqi.p.v', '$.data.iaqi.w.v'
    ] AS written
    FROM feed_calls
    WHERE feed = 'air' AND outcome = 'reading'
)
