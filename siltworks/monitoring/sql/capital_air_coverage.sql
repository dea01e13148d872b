-- uses: feed_calls
SELECT capital, code_iso2, count(response_id) AS calls,
    count(*) FILTER (outcome = 'reading') AS readings,
    max(run_ts) FILTER (outcome = 'reading') AS last_reading_run
FROM (SELECT DISTINCT lower(trim(capital[1], ' ')) AS capital, code_iso2 FROM countries)
LEFT JOIN feed_calls ON feed = 'air' AND city = capital AND country_code = code_iso2
WHERE capital IS NOT NULL AND code_iso2 IS NOT NULL
GROUP BY ALL
