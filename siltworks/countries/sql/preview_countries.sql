SELECT preview, code_iso3, name_common, region, population
FROM (
    (SELECT 'first' AS preview, * FROM countries ORDER BY code_iso3 LIMIT 10)
    UNION ALL (SELECT 'new', * FROM countries WHERE version = 1 ORDER BY code_iso3 LIMIT 10)
    UNION ALL (SELECT 'landlocked', * FROM countries WHERE landlocked ORDER BY code_iso3 LIMIT 1)
)
