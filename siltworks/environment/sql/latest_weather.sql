SELECT (row_number() OVER (ORDER BY measured_at DESC, city))::INTEGER AS recency, city, measured_at,
    temperature, humidity
FROM weather_history
QUALIFY recency <= 10
