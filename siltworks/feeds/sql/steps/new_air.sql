-- uses: air_readings
-- The first reading of each unseen key, from the runs in which every reading fits.
SELECT *
FROM (FROM air_readings QUALIFY bool_and(fits) OVER (PARTITION BY run_ts, execution_id))
ANTI JOIN air_history USING (station_id, measured_at)
QUALIFY row_number() OVER (PARTITION BY station_id, measured_at ORDER BY response_id) = 1
