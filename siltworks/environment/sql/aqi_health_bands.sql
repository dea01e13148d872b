SELECT
    city_name,
    CASE
        WHEN aqi > 300 THEN 'Hazardous'
        WHEN aqi > 200 THEN 'Very Unhealthy'
        WHEN aqi > 150 THEN 'Unhealthy'
        WHEN aqi > 100 THEN 'Unhealthy for Sensitive Groups'
        WHEN aqi > 50 THEN 'Moderate'
        ELSE 'Good'
    END AS band,
    count(*) AS measurements,
    count(*) / sum(count(*)) OVER (PARTITION BY city_name) AS share
FROM air_history
WHERE aqi IS NOT NULL
GROUP BY city_name, band
