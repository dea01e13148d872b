-- uses: country_upserts
SELECT
    run_ts, execution_id, combined, inserted, combined - inserted AS updated,
    ((SELECT count(*) FROM countries) + sum(inserted) OVER (ORDER BY run_ts, execution_id))::BIGINT
        AS total
FROM (
    SELECT run_ts, execution_id, count(turn) AS combined,
        count(*) FILTER (turn = 1 AND id IS NULL) AS inserted
    FROM (SELECT DISTINCT run_ts, execution_id FROM country_responses)
    LEFT JOIN country_upserts USING (run_ts, execution_id)
    LEFT JOIN countries USING (code_iso3)
    GROUP BY ALL
)
