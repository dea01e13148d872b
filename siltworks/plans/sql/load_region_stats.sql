-- uses: region_runs
-- The mean is rounded to hundredths and then to a whole number, in integer arithmetic.
SELECT
    region, total_countries, total_population,
    coalesce(sign(total_population) * ((
        (abs(total_population)::HUGEINT * 200 + total_countries) // nullif(2 * total_countries, 0)
        + 50
    ) // 100), 0)::BIGINT AS avg_population,
    total_area, landlocked_count, independent_count, un_member_count,
    min(run_ts) OVER by_region AS first_loaded_at,
    run_ts AS last_updated_at,
    (count(*) OVER by_region)::INTEGER AS version
FROM region_runs
WINDOW by_region AS (PARTITION BY region)
QUALIFY row_number() OVER (by_region ORDER BY run_ts DESC, execution_id DESC) = 1
