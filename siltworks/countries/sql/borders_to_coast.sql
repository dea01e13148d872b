-- uses: neighbours
WITH RECURSIVE walks(code_iso3, crossings, coast_iso3) AS (
    SELECT code_iso3, 0, code_iso3 FROM countries WHERE NOT landlocked
    UNION
    SELECT neighbour, crossings + 1, coast_iso3
    FROM walks
    JOIN neighbours ON country = code_iso3
    WHERE crossings < (SELECT count(*) FROM countries)
)
SELECT code_iso3, crossings, coast_iso3
FROM countries
LEFT JOIN walks USING (code_iso3)
QUALIFY row_number() OVER (PARTITION BY code_iso3 ORDER BY crossings, coast_iso3) = 1
