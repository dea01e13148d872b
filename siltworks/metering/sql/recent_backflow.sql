-- uses: daily_backflow_history
SELECT meter_serial, count(*) AS backflow_days,
    sum(backflow_volume)::DECIMAL(25, 3) AS total_volume,
    sum(backflow_count)::BIGINT AS total_events, max(backflow_volume) AS max_volume,
    max(backflow_date) AS last_date
FROM daily_backflow_history
WHERE backflow_volume > 0 AND backflow_date >= DATE '2026-03-02' - 7
GROUP BY ALL
ORDER BY total_volume DESC
