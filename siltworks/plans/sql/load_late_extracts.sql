WITH sightings AS (
    SELECT 'meters' AS table_name, extracted_at::DATE AS extract_day, meter_serial AS key
    FROM meters
    UNION ALL
    SELECT 'telemetry', extracted_at::DATE, timestamp_utc::VARCHAR || '|' || meter_serial
    FROM telemetry
), days AS (
    SELECT table_name, extract_day, count(*) AS staged, count(*) - count(key) AS set_aside,
        count(DISTINCT key) FILTER (is_first) AS inserted,
        count(DISTINCT key) FILTER (NOT is_first) AS updated,
        count(key) - count(DISTINCT key) AS duplicates
    FROM (
        SELECT *, rank() OVER by_key = 1 AS is_first
        FROM sightings
        WINDOW by_key AS (PARTITION BY table_name, key ORDER BY extract_day NULLS FIRST)
    )
    GROUP BY ALL
)
SELECT *,
    (sum(inserted) OVER (PARTITION BY table_name ORDER BY extract_day NULLS FIRST))::BIGINT AS total
FROM days
