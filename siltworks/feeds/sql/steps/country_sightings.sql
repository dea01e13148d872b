-- uses: staged_countries
SELECT * FROM staged_countries
WHERE field_set = 'basic' AND code_iso3 IS NOT NULL
QUALIFY position = max(position) OVER (PARTITION BY response_id, code_iso3)
