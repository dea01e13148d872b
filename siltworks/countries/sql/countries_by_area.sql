-- uses: search_terms
SELECT request_id, code_iso3, kind, name_common, region, subregion, area, population
FROM search_terms
JOIN countries
    ON term = lower(CASE kind WHEN 'region' THEN region WHEN 'subregion' THEN subregion END)
