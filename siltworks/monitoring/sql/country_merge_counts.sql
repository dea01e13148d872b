-- uses: country_run_counts
FROM country_run_counts
