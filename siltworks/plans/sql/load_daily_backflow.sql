-- uses: daily_backflow_history
SELECT meter_serial, backflow_date, last_index, backflow_volume, backflow_count,
    created_at, updated_at, source_execution_id
FROM daily_backflow_history
