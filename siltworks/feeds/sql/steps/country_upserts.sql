-- uses: staged_countries
-- Every combination of a run's three records for a code, numbered in the order they apply.
SELECT
    run_ts, execution_id, code_iso3, b.code_iso2, c.code_numeric, b.name_common, b.name_official,
    b.capital, b.region, b.subregion, g.latitude, g.longitude, b.area, g.landlocked, b.population,
    c.timezones, g.borders, c.flag_emoji, c.flag_svg, c.independent, c.un_member,
    row_number() OVER (
        PARTITION BY code_iso3 ORDER BY run_ts, execution_id, b.position, g.position, c.position
    ) AS turn
FROM (FROM staged_countries WHERE field_set = 'basic') b
JOIN (FROM staged_countries WHERE field_set = 'geo') g USING (run_ts, execution_id, code_iso3)
JOIN (FROM staged_countries WHERE field_set = 'culture') c USING (run_ts, execution_id, code_iso3)
