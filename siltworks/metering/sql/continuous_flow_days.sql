-- uses: counter_values
WITH hours AS (
    SELECT meter_serial, date_trunc('hour', timestamp_utc) AS hour,
        arg_max(index_value, timestamp_utc) AS counter
    FROM counter_values
    GROUP BY ALL
)
SELECT a.meter_serial, a.hour::DATE AS day, min(a.counter - b.counter) AS min_hourly_flow,
    sum(a.counter - b.counter)::BIGINT AS total_flow
FROM hours a
JOIN hours b ON a.meter_serial = b.meter_serial AND a.hour = b.hour + INTERVAL 1 HOUR
GROUP BY ALL
HAVING count(*) = 24 AND min_hourly_flow > 0
