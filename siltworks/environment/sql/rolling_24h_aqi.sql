SELECT a.station_id, a.measured_at, a.aqi, count(b.aqi) AS aqi_count, avg(b.aqi) AS avg_aqi_24h,
    max(b.aqi) AS max_aqi_24h
FROM air_history a
JOIN air_history b ON a.station_id = b.station_id
    AND b.measured_at <= a.measured_at AND b.measured_at > a.measured_at - INTERVAL 24 HOURS
GROUP BY ALL
