-- uses: new_air
SELECT city_name, date_trunc('hour', measured_at) AS hour, count(response_id) AS new_readings,
    count(*) AS measurements, avg(aqi) AS avg_aqi
FROM (FROM air_history UNION ALL BY NAME FROM new_air)
GROUP BY ALL
HAVING new_readings > 0
