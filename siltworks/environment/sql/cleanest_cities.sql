SELECT city_name, avg(aqi) AS avg_aqi, count(*) AS measurements,
    rank() OVER (ORDER BY avg(aqi)) AS clean_rank
FROM air_history
WHERE city_name IS NOT NULL AND aqi IS NOT NULL
GROUP BY city_name
