SELECT
    date_trunc('month', measured_at)::DATE AS month_start,
    station_id,
    last_day(measured_at) + 1 <= DATE '2026-03-02' - 300 AS compacted,
    count(*) AS row_count,
    sum(aqi)::BIGINT AS aqi_sum,
    max(measured_at) AS newest_at
FROM air_history
GROUP BY ALL
