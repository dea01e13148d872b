SELECT city_name, date_trunc('hour', measured_at) AS hour, avg(aqi) AS avg_aqi,
    count(*) AS measurements
FROM air_history
GROUP BY ALL
ORDER BY hour DESC, city_name
