-- uses: telemetry_history
SELECT meter_serial, timestamp_utc::DATE AS day, count(*) AS readings,
    min(index_value) AS index_start, max(index_value) AS index_end,
    max(index_value) - min(index_value) AS consumption,
    min(timestamp_utc) AS first_read_at, max(timestamp_utc) AS last_read_at
FROM telemetry_history
GROUP BY ALL
