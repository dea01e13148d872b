WITH rules(rule_name) AS (
    VALUES ('aqi_missing'), ('aqi_range'), ('humidity_range'), ('pollutant_negative'),
        ('position_missing'), ('position_range'), ('city_missing'), ('country_unknown')
), air AS (
    SELECT *, country_code IN (SELECT code_iso2 FROM countries) AS known FROM air_history
)
SELECT rule_name, (SELECT count(*) FROM air) AS checked_rows, count(id) AS violations,
    count(DISTINCT station_id) AS stations
FROM rules
LEFT JOIN air ON CASE rule_name
    WHEN 'aqi_missing' THEN aqi IS NULL
    WHEN 'aqi_range' THEN aqi < 0 OR aqi > 500
    WHEN 'humidity_range' THEN humidity < 0 OR humidity > 100
    WHEN 'pollutant_negative' THEN pm25 < 0 OR pm10 < 0 OR o3 < 0 OR no2 < 0 OR so2 < 0 OR co < 0
    WHEN 'position_missing' THEN latitude IS NULL OR longitude IS NULL
    WHEN 'position_range' THEN latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180
    WHEN 'city_missing' THEN city_name IS NULL OR trim(city_name, ' ') = ''
    WHEN 'country_unknown' THEN known IS NOT TRUE
END
GROUP BY rule_name
