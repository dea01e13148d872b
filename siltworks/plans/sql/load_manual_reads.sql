-- uses: manual_reads_history
SELECT meter_serial, timestamp_utc, timestamp_iso, index_value, read_comment,
    created_at, updated_at, source_execution_id
FROM manual_reads_history
