-- uses: counter_steps meters_history
SELECT account_ref, units, date_trunc('month', timestamp_utc)::DATE AS month_start,
    count(DISTINCT meter_serial) AS meter_count, count(*) AS step_count,
    sum(greatest(index_change, 0))::BIGINT AS consumption
FROM counter_steps
LEFT JOIN meters_history USING (meter_serial)
GROUP BY ALL
