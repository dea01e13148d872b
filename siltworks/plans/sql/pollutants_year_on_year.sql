SELECT *, mean_value / nullif(previous_mean, 0) AS ratio
FROM (
    SELECT country_code, month(measured_at)::INTEGER AS month_number, pollutant,
        count(*) FILTER (year(measured_at) = 2026) AS readings,
        avg(value) FILTER (year(measured_at) = 2026) AS mean_value,
        count(*) FILTER (year(measured_at) = 2025) AS previous_readings,
        avg(value) FILTER (year(measured_at) = 2025) AS previous_mean
    FROM (
        SELECT country_code, measured_at,
            unnest(['pm25', 'pm10', 'o3', 'no2', 'so2', 'co']) AS pollutant,
            unnest([pm25, pm10, o3, no2, so2, co]) AS value
        FROM air_history
    )
    WHERE value IS NOT NULL AND year(measured_at) IN (2025, 2026) AND month(measured_at) <= 3
    GROUP BY ALL
)
