-- uses: countries_by_iso2
WITH readings AS (
    SELECT station_id, measured_at, aqi, city_name, timezones[1] AS tz, measured_at - to_minutes(
        CASE WHEN tz = 'UTC' THEN 0 WHEN regexp_full_match(tz, 'UTC[+-]\d\d:\d\d')
            THEN (tz[5:6]::INTEGER * 60 + tz[8:9]::INTEGER) * if(tz[4] = '-', -1, 1)
        END
    ) AS measured_utc
    FROM air_history
    LEFT JOIN countries_by_iso2 ON code_iso2 = country_code
)
SELECT station_id, a.measured_at, aqi, measured_utc, w.measured_at AS weather_at, temperature,
    precipitation, wind_speed
FROM readings a
LEFT JOIN weather_history w ON city = city_name
    AND w.measured_at BETWEEN measured_utc - INTERVAL 2 HOURS AND measured_utc
QUALIFY row_number() OVER (PARTITION BY station_id, a.measured_at ORDER BY w.measured_at DESC) = 1
