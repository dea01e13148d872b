-- uses: country_upserts
SELECT * EXCLUDE (turn), count(*) OVER in_run AS upserts
FROM country_upserts
WINDOW in_run AS (PARTITION BY run_ts, execution_id, code_iso3)
QUALIFY turn = max(turn) OVER in_run
