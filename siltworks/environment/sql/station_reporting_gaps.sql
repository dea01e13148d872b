SELECT *, (epoch_us(first_after) - epoch_us(last_before)) // 3600000000 - 1 AS missing_hours
FROM (
    SELECT station_id,
        lag(measured_at) OVER (PARTITION BY station_id ORDER BY measured_at) AS last_before,
        measured_at AS first_after
    FROM air_history
)
WHERE first_after >= last_before + INTERVAL 2 HOURS
