-- uses: weather_readings
-- The first reading of each unseen key, from the runs in which every reading fits.
SELECT *
FROM (FROM weather_readings QUALIFY bool_and(fits) OVER (PARTITION BY run_ts, execution_id))
ANTI JOIN weather_history USING (city, measured_at)
QUALIFY row_number() OVER (PARTITION BY city, measured_at ORDER BY response_id) = 1
