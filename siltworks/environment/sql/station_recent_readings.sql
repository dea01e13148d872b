SELECT station_id, measured_at, (row_number() OVER newest_first)::INTEGER AS recency, city_name, aqi
FROM air_history
WHERE measured_at >= DATE '2026-03-02' - 7
    AND station_id IN (SELECT station_id FROM lookup_requests WHERE kind = 'station')
WINDOW newest_first AS (PARTITION BY station_id ORDER BY measured_at DESC)
QUALIFY recency <= 10
