-- uses: telemetry_history
SELECT meter_serial, timestamp_utc, index_value
FROM telemetry_history
QUALIFY timestamp_utc = max(timestamp_utc) OVER (PARTITION BY meter_serial)
