-- uses: staged_countries
SELECT
    code_iso3, code_iso2, name_common, name_official, capital, region, subregion, latitude,
    longitude, area, population, flag_svg,
    min(run_ts) OVER by_code AS first_loaded_at,
    run_ts AS last_updated_at,
    (count(*) OVER by_code)::INTEGER AS version,
    if(count(*) OVER by_code = 1, 'INSERT', 'UPDATE') AS operation
FROM (
    SELECT * FROM staged_countries
    WHERE field_set = 'wide'
    WINDOW in_run AS (PARTITION BY run_ts, execution_id)
    QUALIFY count(DISTINCT code_iso3) OVER in_run = count(*) OVER in_run
)
WINDOW by_code AS (PARTITION BY code_iso3)
QUALIFY row_number() OVER (by_code ORDER BY run_ts DESC, execution_id DESC) = 1
