-- uses: country_sightings
SELECT *, (new_population - old_population) / nullif(old_population, 0) AS relative_change
FROM (
    SELECT run_ts, execution_id, code_iso3,
        coalesce(lag(s.population) OVER in_order, c.population) AS old_population,
        s.population AS new_population
    FROM country_sightings s
    LEFT JOIN countries c USING (code_iso3)
    WHERE s.population IS NOT NULL
    WINDOW in_order AS (PARTITION BY code_iso3 ORDER BY run_ts, execution_id)
)
WHERE abs(new_population - old_population) * 10 > abs(old_population)
