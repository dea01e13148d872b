-- uses: country_sightings
SELECT request_id, requested_at, code_iso3, name_common, region, population
FROM lookup_requests
JOIN country_sightings ON code_iso3 = upper(trim(term, ' ')) AND run_ts <= requested_at
WHERE kind = 'code'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY run_ts DESC, execution_id DESC) = 1
