-- uses: routes_history meters_history
WITH listed AS (
    SELECT route_code, meter_serial, count(*)::INTEGER AS times
    FROM (SELECT route_code, unnest(meter_serials) AS meter_serial FROM routes_history)
    WHERE meter_serial IS NOT NULL
    GROUP BY ALL
)
SELECT route_code, meter_serial, coalesce(times, 0) AS times_listed,
    CASE
        WHEN times IS NULL THEN 'not_listed'
        WHEN id IS NOT NULL THEN 'agreed'
        WHEN meter_serial IN (SELECT meter_serial FROM meters_history) THEN 'not_assigned'
        ELSE 'unknown_meter'
    END AS finding
FROM listed
FULL JOIN (FROM meters_history WHERE route_code IS NOT NULL) USING (route_code, meter_serial)
