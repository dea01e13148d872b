-- uses: country_records
SELECT code_iso3, code_iso2, code_numeric, independent, un_member, run_ts AS last_seen_at,
    count(DISTINCT (run_ts, execution_id)) OVER by_code AS runs_seen
FROM country_records
WHERE field_set = 'political' AND code_iso3 IS NOT NULL
WINDOW by_code AS (PARTITION BY code_iso3)
QUALIFY row_number() OVER (by_code ORDER BY run_ts DESC, response_id DESC, position DESC) = 1
