SELECT meter_serial, (row_number() OVER in_order)::INTEGER AS change_no,
    account_ref, route_code, units, collection_method,
    extracted_at AS valid_from, lead(extracted_at) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT *, json_array(account_ref, route_code, units, collection_method) AS state
    FROM (
        FROM meters
        WHERE meter_serial IS NOT NULL
        QUALIFY id = max(id) OVER (PARTITION BY meter_serial, extracted_at)
    )
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY meter_serial ORDER BY extracted_at NULLS FIRST)
)
WINDOW in_order AS (PARTITION BY meter_serial ORDER BY extracted_at NULLS FIRST)
