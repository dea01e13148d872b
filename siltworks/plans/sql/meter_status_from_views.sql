WITH loads (load_number, until) AS (
    VALUES (1, TIMESTAMP '2026-02-27'), (2, TIMESTAMP 'infinity')
), readings AS (
    FROM loads JOIN telemetry ON coalesce(extracted_at, '-infinity') < until
    WHERE meter_serial IS NOT NULL AND timestamp_utc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY load_number, meter_serial, timestamp_utc
        ORDER BY extracted_at DESC NULLS LAST, id DESC) = 1
), backflow AS (
    FROM loads JOIN daily_backflow ON coalesce(extracted_at, '-infinity') < until
    WHERE meter_serial IS NOT NULL AND backflow_date >= DATE '2026-02-23'
    QUALIFY row_number() OVER (
        PARTITION BY load_number, meter_serial, backflow_date
        ORDER BY extracted_at DESC NULLS LAST, id DESC) = 1
), latest AS (
    SELECT load_number, meter_serial, timestamp_utc AS last_read_at, index_value
    FROM readings
    QUALIFY timestamp_utc = max(timestamp_utc) OVER (PARTITION BY load_number, meter_serial)
), used AS (
    SELECT load_number, meter_serial, count(*) AS days_read, sum(spread)::BIGINT AS consumption
    FROM (
        SELECT load_number, meter_serial, max(index_value) - min(index_value) AS spread
        FROM readings
        WHERE timestamp_utc >= TIMESTAMP '2026-02-23'
        GROUP BY load_number, meter_serial, timestamp_utc::DATE
    )
    GROUP BY ALL
), leaked AS (
    SELECT load_number, meter_serial, count(*) AS backflow_days,
        sum(backflow_volume)::DECIMAL(25, 3) AS total_volume, max(backflow_volume) AS peak
    FROM backflow
    WHERE backflow_volume > 0
    GROUP BY ALL
)
SELECT load_number, meter_serial, last_read_at, index_value, coalesce(days_read, 0) AS days_read,
    consumption, backflow_days, total_volume,
    CASE WHEN peak > 100 THEN 'CRÍTICO' WHEN peak > 10 THEN 'ALTO' WHEN peak > 0 THEN 'BAJO'
    END AS worst_severity
FROM latest
LEFT JOIN used USING (load_number, meter_serial)
FULL JOIN leaked USING (load_number, meter_serial)
