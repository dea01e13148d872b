-- uses: meters_history
SELECT m.meter_serial, account_ref, route_code, collection_method,
    max(timestamp_utc) AS last_read_at,
    (DATE '2026-03-02' - max(timestamp_utc)::DATE)::INTEGER AS silent_days
FROM meters_history m
LEFT JOIN telemetry t ON t.meter_serial = m.meter_serial AND timestamp_utc <= DATE '2026-03-02'
GROUP BY ALL
HAVING last_read_at IS NULL OR last_read_at < DATE '2026-03-02' - 7
