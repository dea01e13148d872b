-- uses: country_upserts
WITH remaining AS (
    FROM country_upserts
    WHERE execution_id <> (SELECT max_by(execution_id, (run_ts, execution_id)) FROM country_upserts)
)
SELECT
    u.* EXCLUDE (run_ts, execution_id, turn),
    if(c.id IS NULL, min(run_ts) OVER by_code, c.first_loaded_at) AS first_loaded_at,
    run_ts AS last_updated_at,
    (if(c.id IS NULL, 0, c.version) + count(*) OVER by_code)::INTEGER AS version
FROM remaining u
LEFT JOIN countries c USING (code_iso3)
WINDOW by_code AS (PARTITION BY code_iso3)
QUALIFY turn = max(turn) OVER by_code
UNION ALL BY NAME
SELECT * EXCLUDE (id, name_native, languages, currencies)
FROM countries
ANTI JOIN remaining USING (code_iso3)
