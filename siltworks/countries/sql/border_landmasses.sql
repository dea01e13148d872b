-- uses: neighbours
WITH RECURSIVE reachable(origin, reached) AS (
    SELECT code_iso3, code_iso3 FROM countries
    UNION
    SELECT origin, neighbour FROM reachable JOIN neighbours ON country = reached
)
SELECT origin AS code_iso3, min(reached) AS landmass, count(*) AS landmass_countries,
    sum(population)::BIGINT AS landmass_population
FROM reachable
JOIN countries ON countries.code_iso3 = reached
GROUP BY origin
