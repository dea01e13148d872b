-- uses: telemetry_history daily_backflow_history
WITH series (name, source, moment) AS (
    SELECT 'air_history', station_id::VARCHAR, measured_at FROM air_history
    UNION ALL SELECT 'weather_history', city, measured_at FROM weather_history
    UNION ALL SELECT 'telemetry', meter_serial, timestamp_utc FROM telemetry_history
    UNION ALL SELECT 'daily_backflow', meter_serial, backflow_date FROM daily_backflow_history
)
SELECT table_name, window_days, count(moment) AS row_count, count(DISTINCT source) AS source_count,
    count(DISTINCT moment::DATE) AS day_count, min(moment) AS first_at, max(moment) AS last_at
FROM (
    SELECT *, unnest([7, 30]) AS window_days
    FROM unnest(['air_history', 'weather_history', 'telemetry', 'daily_backflow']) t(table_name)
)
LEFT JOIN series ON name = table_name AND moment >= TIMESTAMP '2026-03-02' - to_days(window_days)
GROUP BY ALL
