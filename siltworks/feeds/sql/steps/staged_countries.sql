-- uses: country_records
-- The sound records of each run's last non-empty response per field set.
SELECT * FROM country_records
QUALIFY response_id = max(response_id) OVER (PARTITION BY run_ts, execution_id, field_set)
    AND reason IS NULL
