-- uses: region_runs
SELECT run_ts, execution_id, region, total_countries, total_population,
    rank() OVER (in_run ORDER BY total_population DESC)::INTEGER AS population_rank,
    rank() OVER (in_run ORDER BY total_countries DESC)::INTEGER AS countries_rank
FROM region_runs
WINDOW in_run AS (PARTITION BY run_ts, execution_id)
