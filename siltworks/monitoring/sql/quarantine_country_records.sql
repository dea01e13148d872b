-- uses: country_records
SELECT response_id, position, execution_id, field_set, coalesce(code_iso3, 'UNKNOWN') AS code,
    reason
FROM country_records
WHERE reason IS NOT NULL AND field_set IN ('basic', 'geo', 'culture', 'wide')
