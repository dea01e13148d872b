-- uses: routes_history
SELECT route_code, route_name, meter_serials, raw_data, created_at, updated_at, source_execution_id
FROM routes_history
