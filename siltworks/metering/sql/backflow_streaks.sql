-- uses: daily_backflow_history meter_alarms_history
SELECT b.meter_serial, min(backflow_date) AS start_date, max(backflow_date) AS end_date,
    count(*)::INTEGER AS streak_days, sum(backflow_volume)::DECIMAL(25, 3) AS total_volume,
    max(backflow_volume) AS max_volume,
    count(*) FILTER (
        list_has_any([lower(trim(t, ' ')) FOR t IN alarm_types], ['backflow', 'leak'])
    )::INTEGER AS alarm_days
FROM (
    SELECT *, backflow_date
        - (row_number() OVER (PARTITION BY meter_serial ORDER BY backflow_date))::INTEGER AS streak
    FROM daily_backflow_history
    WHERE backflow_volume > 0
) b
LEFT JOIN meter_alarms_history a ON a.meter_serial = b.meter_serial AND alarm_date = backflow_date
GROUP BY b.meter_serial, streak
HAVING count(*) >= 2
