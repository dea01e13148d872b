-- uses: meters_history
SELECT meter_serial, account_ref, meter_format, units, collection_method, installation_date,
    route_code, raw_data, created_at, updated_at, source_execution_id
FROM meters_history
