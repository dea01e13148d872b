SELECT meter_serial, timestamp_utc,
    first(index_value ORDER BY extracted_at NULLS FIRST, id) AS first_index,
    last(index_value ORDER BY extracted_at NULLS FIRST, id) AS final_index,
    max(extracted_at) AS final_extracted_at,
    count(*) AS extracts,
    count(DISTINCT [index_value]) AS distinct_values
FROM telemetry
WHERE meter_serial IS NOT NULL AND timestamp_utc IS NOT NULL
GROUP BY ALL
HAVING distinct_values > 1
