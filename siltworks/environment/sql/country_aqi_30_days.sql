SELECT country_code, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi, count(*) AS measurements
FROM air_history
WHERE measured_at >= DATE '2026-03-02' - 30
GROUP BY ALL
ORDER BY avg_aqi DESC NULLS FIRST
