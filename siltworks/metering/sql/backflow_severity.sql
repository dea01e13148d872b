-- uses: daily_backflow_history
SELECT meter_serial, backflow_date, last_index, backflow_volume, backflow_count,
    if(backflow_volume > 100, 'CRÍTICO', if(backflow_volume > 10, 'ALTO', 'BAJO')) AS severity
FROM daily_backflow_history
WHERE backflow_volume > 0
ORDER BY backflow_date DESC, backflow_volume DESC
