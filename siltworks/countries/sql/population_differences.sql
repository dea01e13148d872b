-- uses: staged_countries
SELECT response_id, position, execution_id, code_iso3, s.name_common AS staged_name,
    c.name_common AS stored_name, s.population AS staged_population,
    c.population AS stored_population, 'DIFFERENT' AS status
FROM staged_countries s
JOIN countries c USING (code_iso3)
WHERE field_set = 'basic' AND s.population <> c.population
