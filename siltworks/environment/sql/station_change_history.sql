SELECT station_id, (row_number() OVER in_order)::INTEGER AS change_no,
    city_name, country_code, latitude, longitude,
    measured_at AS valid_from, lead(measured_at) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT *, json_array(city_name, country_code, latitude, longitude) AS state
    FROM air_history
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY station_id ORDER BY measured_at)
)
WINDOW in_order AS (PARTITION BY station_id ORDER BY measured_at)
