-- uses: meter_alarms_history
SELECT meter_serial, alarm_date, alarm_types, created_at, updated_at, source_execution_id
FROM meter_alarms_history
