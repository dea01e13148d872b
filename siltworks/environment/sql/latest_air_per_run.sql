SELECT execution_id, (row_number() OVER newest_first)::INTEGER AS recency, station_id, measured_at,
    city_name, aqi, pm25, dominant_pollutant
FROM air_history
WHERE execution_id IS NOT NULL
WINDOW newest_first AS (PARTITION BY execution_id ORDER BY measured_at DESC, station_id)
QUALIFY recency <= 5
