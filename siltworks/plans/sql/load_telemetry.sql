-- uses: telemetry_history
SELECT meter_serial, timestamp_utc, timestamp_iso, index_value, index_value_str,
    created_at, updated_at, source_execution_id
FROM telemetry_history
