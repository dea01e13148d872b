UNPIVOT (
    SELECT 'telemetry' AS table_name,
        count(*) FILTER (NOT has_key) AS key_missing,
        count(*) - key_missing - count(DISTINCT (meter_serial, timestamp_utc)) FILTER (has_key)
            AS key_repeated,
        count(*) FILTER (length(meter_serial) > 50) AS meter_serial_too_long,
        count(*) FILTER (length(timestamp_iso) > 50) AS timestamp_iso_too_long,
        count(*) FILTER (length(index_value_str) > 50) AS index_value_str_too_long
    FROM (SELECT *, meter_serial NOTNULL AND timestamp_utc NOTNULL AS has_key FROM telemetry)
    UNION ALL BY NAME
    SELECT 'manual_reads' AS table_name,
        count(*) FILTER (NOT has_key) AS key_missing,
        count(*) - key_missing - count(DISTINCT (meter_serial, timestamp_utc)) FILTER (has_key)
            AS key_repeated,
        count(*) FILTER (length(meter_serial) > 50) AS meter_serial_too_long,
        count(*) FILTER (length(timestamp_iso) > 50) AS timestamp_iso_too_long
    FROM (SELECT *, meter_serial NOTNULL AND timestamp_utc NOTNULL AS has_key FROM manual_reads)
    UNION ALL BY NAME
    SELECT 'daily_backflow' AS table_name,
        count(*) FILTER (NOT has_key) AS key_missing,
        count(*) - key_missing - count(DISTINCT (meter_serial, backflow_date)) FILTER (has_key)
            AS key_repeated,
        count(*) FILTER (length(meter_serial) > 50) AS meter_serial_too_long
    FROM (SELECT *, meter_serial NOTNULL AND backflow_date NOTNULL AS has_key FROM daily_backflow)
    UNION ALL BY NAME
    SELECT 'meter_alarms' AS table_name,
        count(*) FILTER (NOT has_key) AS key_missing,
        count(*) - key_missing - count(DISTINCT (meter_serial, alarm_date)) FILTER (has_key)
            AS key_repeated,
        count(*) FILTER (length(meter_serial) > 50) AS meter_serial_too_long
    FROM (SELECT *, meter_serial NOTNULL AND alarm_date NOTNULL AS has_key FROM meter_alarms)
    UNION ALL BY NAME
    SELECT 'meters' AS table_name,
        count(*) FILTER (NOT has_key) AS key_missing,
        count(*) - key_missing - count(DISTINCT meter_serial) FILTER (has_key)
            AS key_repeated,
        count(*) FILTER (length(meter_serial) > 50) AS meter_serial_too_long,
        count(*) FILTER (length(account_ref) > 50) AS account_ref_too_long,
        count(*) FILTER (length(meter_format) > 20) AS meter_format_too_long,
        count(*) FILTER (length(units) > 20) AS units_too_long,
        count(*) FILTER (length(collection_method) > 50) AS collection_method_too_long,
        count(*) FILTER (length(installation_date) > 20) AS installation_date_too_long,
        count(*) FILTER (length(route_code) > 50) AS route_code_too_long
    FROM (SELECT *, meter_serial NOTNULL AS has_key FROM meters)
    UNION ALL BY NAME
    SELECT 'routes' AS table_name,
        count(*) FILTER (NOT has_key) AS key_missing,
        count(*) - key_missing - count(DISTINCT route_code) FILTER (has_key)
            AS key_repeated,
        count(*) FILTER (length(route_code) > 50) AS route_code_too_long,
        count(*) FILTER (length(route_name) > 255) AS route_name_too_long
    FROM (SELECT *, route_code NOTNULL AS has_key FROM routes)
) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME rule_name VALUE violations
