-- uses: country_run_counts region_runs feed_run_counts
WITH country_calls AS (
    SELECT run_ts, execution_id, bool_and(answered) AS answered
    FROM (
        SELECT run_ts, execution_id, bool_or(ok) AS answered
        FROM country_responses
        WHERE field_set IN ('basic', 'geo', 'culture')
        GROUP BY run_ts, execution_id, field_set
    )
    GROUP BY ALL
), regions AS (
    SELECT run_ts, execution_id, count(turn) AS staged, count(*) FILTER (turn = 1) AS inserted
    FROM (SELECT DISTINCT run_ts, execution_id FROM country_responses WHERE field_set = 'region')
    LEFT JOIN (
        SELECT *, row_number() OVER (PARTITION BY region ORDER BY run_ts, execution_id) AS turn
        FROM region_runs
    ) USING (run_ts, execution_id)
    GROUP BY ALL
)
SELECT 'countries' AS job, run_ts, execution_id,
    CASE WHEN NOT answered THEN 'FAILED' WHEN combined = 0 THEN 'NO_DATA' ELSE 'SUCCESS' END
        AS status,
    combined AS staged, inserted, updated, 0::BIGINT AS duplicates, total
FROM country_run_counts JOIN country_calls USING (run_ts, execution_id)
UNION ALL
SELECT 'region_stats', run_ts, execution_id, if(staged = 0, 'NO_DATA', 'SUCCESS'), staged, inserted,
    staged - inserted, 0, (sum(inserted) OVER (ORDER BY run_ts, execution_id))::BIGINT
FROM regions
UNION ALL
SELECT if(feed = 'air', 'air_quality', feed), run_ts, execution_id,
    if(feed = 'weather' AND staged = 0, 'FAILED', status), staged, inserted, 0, duplicates, total
FROM feed_run_counts
