-- uses: staged_countries
SELECT response_id, position, code_iso2, code_iso3, latitude, longitude, landlocked, borders,
    execution_id, run_ts AS loaded_at
FROM staged_countries
WHERE field_set = 'geo'
