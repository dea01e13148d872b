-- uses: country_records feed_calls
WITH calls AS (
    SELECT 'country' AS source, field_set AS task, run_ts, execution_id, ok, elapsed_ms,
        coalesce(codes, []) AS codes
    FROM (SELECT DISTINCT * FROM country_responses)
    LEFT JOIN (SELECT response_id, list(code_iso3) AS codes FROM country_records GROUP BY ALL)
        USING (response_id)
    UNION ALL
    SELECT 'feed', feed, run_ts, execution_id, ok, elapsed_ms,
        if(outcome = 'reading', [country_code], [])
    FROM feed_calls
)
SELECT
    source, task, run_ts, execution_id,
    count(*) AS calls,
    count(*) FILTER (NOT ok) AS errors,
    count(*) FILTER (len(codes) > 0) AS with_data,
    count(*) FILTER (len(codes) = 0) AS without_data,
    sum(len(codes))::BIGINT AS records,
    len(list_distinct(flatten(list(codes)))) AS countries,
    sum(elapsed_ms)::BIGINT AS call_ms,
    CASE WHEN records > 0 THEN 'SUCCESS' WHEN bool_or(ok) THEN 'NO_DATA' ELSE 'FAILED' END AS status
FROM calls
GROUP BY source, task, run_ts, execution_id
