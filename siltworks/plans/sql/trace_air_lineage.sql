-- uses: new_air
WITH candidates AS (
    SELECT *, 'backfill' AS origin, 1 AS precedence FROM air_readings
    WHERE fits AND response_id % 3 = 0
    UNION ALL BY NAME SELECT *, 'stored' AS origin, 2 AS precedence FROM air_history
    UNION ALL BY NAME SELECT *, 'append' AS origin, 3 AS precedence FROM new_air
), landed AS (
    SELECT station_id, measured_at, count(*) AS readings FROM air_readings WHERE fits GROUP BY ALL
)
SELECT station_id, measured_at, origin, response_id, aqi, execution_id, loaded_at,
    coalesce(readings, 0) - (origin <> 'stored')::INTEGER AS passed_over
FROM candidates LEFT JOIN landed USING (station_id, measured_at)
QUALIFY row_number() OVER (
    PARTITION BY station_id, measured_at ORDER BY precedence, response_id DESC) = 1
