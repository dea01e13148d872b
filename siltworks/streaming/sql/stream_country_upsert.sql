-- uses: country_records
SELECT
    code_iso3, code_iso2, name_common, name_official, capital, region, subregion, area, population,
    first(if(id IS NULL, run_ts, first_loaded_at)) OVER in_order AS first_loaded_at,
    if(id IS NULL, run_ts, last_updated_at) AS last_updated_at,
    (first(if(id IS NULL, 0, version)) OVER in_order + count(response_id) OVER in_order)::INTEGER
        AS version
FROM (
    FROM countries
    UNION ALL BY NAME
    FROM country_records WHERE field_set = 'basic' AND reason IS NULL AND code_iso3 IS NOT NULL
)
WINDOW in_order AS (PARTITION BY code_iso3 ORDER BY run_ts NULLS FIRST, response_id, position)
QUALIFY lead(code_iso3) OVER in_order IS NULL
