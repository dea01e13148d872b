-- uses: country_upserts region_runs new_weather new_air
SELECT 'countries' AS table_name, count(id) AS rows_before, count(*) AS rows_after,
    sum(if(id IS NULL, 0, version) + coalesce(upserts, 0))::BIGINT AS version_sum,
    max(coalesce(last_run, last_updated_at)) AS last_load_at
FROM countries
FULL JOIN (
    SELECT code_iso3, count(*) AS upserts, max(run_ts) AS last_run FROM country_upserts GROUP BY ALL
) USING (code_iso3)
UNION ALL
SELECT 'region_stats', 0, count(DISTINCT region), nullif(count(*), 0), max(run_ts) FROM region_runs
UNION ALL
SELECT 'weather', count(id), count(*), NULL, max(loaded_at)
FROM (FROM weather_history UNION ALL BY NAME FROM new_weather)
UNION ALL
SELECT 'air_quality', count(id), count(*), NULL, max(loaded_at)
FROM (FROM air_history UNION ALL BY NAME FROM new_air)
