SELECT *, min(extracted_at) OVER by_key AS created_at, max(extracted_at) OVER by_key AS updated_at,
    execution_id AS source_execution_id
FROM daily_backflow
WHERE meter_serial IS NOT NULL AND backflow_date IS NOT NULL
WINDOW by_key AS (PARTITION BY meter_serial, backflow_date)
QUALIFY row_number() OVER (by_key ORDER BY extracted_at DESC NULLS LAST, id DESC) = 1
