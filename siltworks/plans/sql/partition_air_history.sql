SELECT
    date_trunc('month', measured_at)::DATE AS range_start,
    last_day(measured_at) + 1 AS range_end,
    count(*) AS row_count,
    count(DISTINCT station_id) AS station_count,
    min(measured_at) AS first_measured_at,
    max(measured_at) AS last_measured_at
FROM air_history
GROUP BY ALL
