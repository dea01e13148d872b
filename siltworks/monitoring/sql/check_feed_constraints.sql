-- uses: reading_faults
SELECT
    feed, run_ts, execution_id,
    count(*) AS readings,
    count(*) FILTER (missing_key) AS missing_key,
    count(*) FILTER (unreadable) AS unreadable,
    count(*) FILTER (too_long) AS too_long,
    count(*) FILTER (too_large) AS too_large,
    count(reading_key) - count(DISTINCT reading_key) AS repeated_keys,
    bool_and(fits) AS passes
FROM reading_faults
GROUP BY ALL
