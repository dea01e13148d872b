-- uses: feed_calls weather_readings air_readings new_weather new_air
WITH runs AS (
    SELECT feed, run_ts, execution_id, count(fits) AS staged, bool_and(fits) AS all_fit,
        count(is_new) AS inserted
    FROM feed_calls
    LEFT JOIN (
        SELECT response_id, fits FROM weather_readings
        UNION ALL SELECT response_id, fits FROM air_readings
    ) USING (response_id)
    LEFT JOIN (
        SELECT response_id, true AS is_new FROM new_weather
        UNION ALL SELECT response_id, true FROM new_air
    ) USING (response_id)
    GROUP BY ALL
), sizes AS (
    SELECT 'weather' AS feed, count(*) AS rows_before FROM weather_history
    UNION ALL SELECT 'air', count(*) FROM air_history
)
SELECT
    feed, run_ts, execution_id,
    CASE WHEN staged = 0 THEN 'NO_DATA' WHEN all_fit THEN 'SUCCESS' ELSE 'FAILED' END AS status,
    staged, inserted, if(all_fit, staged - inserted, 0) AS duplicates,
    (rows_before + sum(inserted) OVER (PARTITION BY feed ORDER BY run_ts, execution_id))::BIGINT
        AS total
FROM runs
JOIN sizes USING (feed)
