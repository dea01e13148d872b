-- uses: reading_faults
SELECT feed, response_id, run_ts, execution_id, concat_ws(
    ',',
    if(missing_key, 'missing_key', NULL),
    if(unreadable, 'unreadable', NULL),
    if(too_long, 'too_long', NULL),
    if(too_large, 'too_large', NULL)
) AS reason
FROM reading_faults
WHERE NOT fits
