SELECT code_iso3, name_common, first_loaded_at, last_updated_at, version,
    CASE WHEN version = 1 THEN 'inserted' WHEN version > 1 THEN 'updated' END AS state,
    coalesce(last_updated_at > first_loaded_at, false) AS updated_since_load
FROM countries
ORDER BY last_updated_at DESC NULLS FIRST, code_iso3
