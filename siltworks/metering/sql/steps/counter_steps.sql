-- uses: counter_values
SELECT meter_serial, timestamp_utc, lag(timestamp_utc) OVER by_time AS previous_at,
    index_value - lag(index_value) OVER by_time AS index_change
FROM counter_values
WINDOW by_time AS (PARTITION BY meter_serial ORDER BY timestamp_utc)
QUALIFY previous_at IS NOT NULL
