-- uses: country_sightings
SELECT code_iso3, (row_number() OVER in_order)::INTEGER AS change_no,
    name_common, capital, region, subregion, area, population,
    run_ts AS valid_from, lead(run_ts) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM (
    SELECT *, json_array(name_common, capital, region, subregion, area, population) AS state
    FROM country_sightings
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY code_iso3 ORDER BY run_ts, execution_id)
)
WINDOW in_order AS (PARTITION BY code_iso3 ORDER BY run_ts, execution_id)
