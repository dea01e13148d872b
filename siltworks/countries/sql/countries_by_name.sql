-- uses: search_terms
SELECT request_id, code_iso3, name_common, name_official, region, population
FROM search_terms
JOIN countries ON contains(lower(name_common), term) OR contains(lower(name_official), term)
WHERE kind = 'name'
