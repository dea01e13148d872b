SELECT country, avg(temperature) AS avg_temperature, count(temperature) AS temperature_count
FROM weather_history
GROUP BY ALL
