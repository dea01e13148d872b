SELECT *, min(extracted_at) OVER by_key AS created_at, max(extracted_at) OVER by_key AS updated_at,
    execution_id AS source_execution_id
FROM routes
WHERE route_code IS NOT NULL
WINDOW by_key AS (PARTITION BY route_code)
QUALIFY row_number() OVER (by_key ORDER BY extracted_at DESC NULLS LAST, id DESC) = 1
