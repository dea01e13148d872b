SELECT 'country_responses' AS table_name, count(*) AS row_count, max(run_ts) AS last_load_at
FROM country_responses
UNION ALL SELECT 'feed_responses', count(*), max(run_ts) FROM feed_responses
UNION ALL SELECT 'countries', count(*), max(last_updated_at) FROM countries
UNION ALL SELECT 'weather_history', count(*), max(loaded_at) FROM weather_history
UNION ALL SELECT 'air_history', count(*), max(loaded_at) FROM air_history
UNION ALL SELECT 'telemetry', count(*), max(extracted_at) FROM telemetry
UNION ALL SELECT 'manual_reads', count(*), max(extracted_at) FROM manual_reads
UNION ALL SELECT 'daily_backflow', count(*), max(extracted_at) FROM daily_backflow
UNION ALL SELECT 'meter_alarms', count(*), max(extracted_at) FROM meter_alarms
UNION ALL SELECT 'meters', count(*), max(extracted_at) FROM meters
UNION ALL SELECT 'routes', count(*), max(extracted_at) FROM routes
