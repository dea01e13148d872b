-- uses: staged_countries
SELECT response_id, position, code_iso2, code_iso3, name_common, name_official, native_languages,
    capital, region, subregion, area, population, execution_id, run_ts AS loaded_at
FROM staged_countries
WHERE field_set = 'basic'
