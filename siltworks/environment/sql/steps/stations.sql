SELECT * FROM air_history
QUALIFY measured_at = max(measured_at) OVER (PARTITION BY station_id)
