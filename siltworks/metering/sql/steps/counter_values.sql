-- uses: telemetry_history
SELECT meter_serial, timestamp_utc, index_value
FROM telemetry_history
WHERE index_value <> 4294967295
