-- uses: country_arrays country_records
SELECT
    a.run_ts, a.execution_id, a.region_name AS region,
    count(position)::INTEGER AS total_countries,
    coalesce(sum(population), 0)::BIGINT AS total_population,
    round(coalesce(sum(exact_area), 0), 2)::DECIMAL(15, 2) AS total_area,
    count(*) FILTER (landlocked)::INTEGER AS landlocked_count,
    count(*) FILTER (independent)::INTEGER AS independent_count,
    count(*) FILTER (un_member)::INTEGER AS un_member_count
FROM (
    SELECT run_ts, execution_id, region_name, max(response_id) AS response_id
    FROM country_arrays
    WHERE field_set = 'region' AND region_name IS NOT NULL
    GROUP BY ALL
) a
LEFT JOIN country_records USING (response_id)
GROUP BY a.run_ts, a.execution_id, a.region_name
