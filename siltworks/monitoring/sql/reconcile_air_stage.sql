-- uses: air_readings
SELECT
    date_trunc('month', measured_at)::DATE AS month_start,
    count(response_id) AS staged_rows,
    count(DISTINCT (station_id, measured_at)) FILTER (fits) AS staged_keys,
    count(DISTINCT id) AS stored_rows,
    count(DISTINCT (station_id, measured_at)) FILTER (id IS NULL) AS new_keys,
    count(DISTINCT id) FILTER (fits) AS matched_keys,
    count(*) FILTER (response_id IS NULL) AS retained_keys,
    count(DISTINCT id) FILTER (fits AND staged.aqi IS DISTINCT FROM air_history.aqi)
        AS conflicting_keys
FROM (FROM air_readings WHERE fits) staged
FULL JOIN air_history USING (station_id, measured_at)
GROUP BY ALL
