-- uses: manual_reads_history counter_values
SELECT *,
    CASE
        WHEN index_before IS NULL OR index_after IS NULL THEN 'unchecked'
        WHEN manual_index BETWEEN index_before AND index_after THEN 'consistent'
        WHEN manual_index BETWEEN index_after AND index_before THEN 'consistent'
        ELSE 'mismatch'
    END AS verdict
FROM (
    SELECT m.meter_serial, m.timestamp_utc, m.index_value AS manual_index,
        arg_max(t.index_value, t.timestamp_utc) FILTER (t.timestamp_utc <= m.timestamp_utc)
            AS index_before,
        arg_min(t.index_value, t.timestamp_utc) FILTER (t.timestamp_utc > m.timestamp_utc)
            AS index_after
    FROM manual_reads_history m
    LEFT JOIN counter_values t ON t.meter_serial = m.meter_serial AND t.timestamp_utc
        BETWEEN m.timestamp_utc - INTERVAL 24 HOURS AND m.timestamp_utc + INTERVAL 24 HOURS
    WHERE m.index_value IS NOT NULL
    GROUP BY ALL
)
