-- uses: search_terms
SELECT request_id, code_iso3, name_common, population, landlocked,
    languages IS NOT NULL AS has_languages, currencies IS NOT NULL AS has_currencies
FROM search_terms
JOIN countries ON term = lower(code_iso2) OR term = lower(code_iso3)
WHERE kind = 'code'
