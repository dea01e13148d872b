-- uses: country_upserts air_readings
-- Step 0 is the country table before any run.
WITH runs AS (
    SELECT *, row_number() OVER (ORDER BY run_ts, execution_id) AS step
    FROM (
        SELECT run_ts, execution_id FROM country_responses
        UNION SELECT run_ts, execution_id FROM feed_responses
    )
), states AS (
    SELECT code_iso3, code_iso2, capital, 0 AS since, 0 AS turn FROM countries
    UNION ALL
    SELECT code_iso3, code_iso2, capital, step, turn
    FROM country_upserts JOIN runs USING (run_ts, execution_id)
), held AS (
    SELECT DISTINCT step, lower(trim(capital[1], ' ')) AS capital, code_iso2
    FROM (
        FROM (SELECT step FROM runs UNION SELECT 0) JOIN states ON since <= step
        QUALIFY turn = max(turn) OVER (PARTITION BY step, code_iso3)
    ) latest
    WHERE latest.capital[1] IS NOT NULL AND code_iso2 IS NOT NULL
), asked AS (
    SELECT run_ts, execution_id, capital, code_iso2, was_held IS NULL AS is_new, response_id
    FROM held
    JOIN runs USING (step)
    LEFT JOIN (SELECT step + 1 AS step, capital, code_iso2, true AS was_held FROM held)
        USING (step, capital, code_iso2)
    LEFT JOIN (
        SELECT run_ts, execution_id, city AS capital, country_code AS code_iso2,
            max(response_id) AS response_id
        FROM feed_responses
        WHERE feed = 'air'
        GROUP BY ALL
    ) USING (run_ts, execution_id, capital, code_iso2)
), added AS (
    SELECT response_id, station_id, measured_at, aqi
    FROM (
        FROM air_readings
        WHERE response_id IN (SELECT response_id FROM asked)
        QUALIFY bool_and(fits) OVER (PARTITION BY run_ts, execution_id)
    )
    ANTI JOIN air_history USING (station_id, measured_at)
    QUALIFY row_number() OVER (PARTITION BY station_id, measured_at ORDER BY response_id) = 1
)
SELECT asked.*, station_id IS NOT NULL AS inserted, station_id, measured_at, aqi
FROM asked LEFT JOIN added USING (response_id)
