-- uses: countries_by_iso2
SELECT region, measured_at::DATE AS day, count(*) AS readings, count(DISTINCT city) AS cities,
    min(temperature) AS min_temperature, max(temperature) AS max_temperature,
    avg(temperature) AS avg_temperature, sum(precipitation)::DECIMAL(17, 2) AS total_precipitation,
    max(wind_speed) AS max_wind_speed
FROM weather_history
LEFT JOIN countries_by_iso2 ON code_iso2 = country
GROUP BY ALL
