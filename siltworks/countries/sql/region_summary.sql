SELECT region, count(*) AS country_count, sum(population)::BIGINT AS total_population,
    avg(population) AS avg_population, max(population) AS largest_population, avg(area) AS avg_area
FROM countries
GROUP BY region
ORDER BY total_population DESC NULLS FIRST
