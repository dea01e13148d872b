-- uses: meter_alarms_history meters_history
SELECT route_code, alarm_type, count(DISTINCT (meter_serial, alarm_date)) AS alarm_days,
    count(DISTINCT meter_serial) AS meter_count, min(alarm_date) AS first_date,
    max(alarm_date) AS last_date
FROM (
    SELECT meter_serial, alarm_date, lower(trim(unnest(alarm_types), ' ')) AS alarm_type
    FROM meter_alarms_history
)
LEFT JOIN meters_history USING (meter_serial)
WHERE alarm_type <> ''
GROUP BY ALL
