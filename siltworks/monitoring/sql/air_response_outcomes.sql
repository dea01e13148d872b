-- uses: feed_calls
SELECT
    response_id,
    outcome,
    try_cast(reading ->> '$.data.idx' AS BIGINT) AS station_id,
    try_cast(reading ->> '$.data.aqi' AS INTEGER) AS aqi,
    reading ->> '$.data.city.url' AS city_url,
    CASE WHEN outcome = 'reading' THEN measured_at END AS measured_at,
    reading ->> '$.data.time.tz' AS time_zone,
    try_cast(reading ->> '$.data.time.v' AS BIGINT) AS epoch_seconds,
    CASE WHEN regexp_full_match(time_zone, '[+-]\d\d:\d\d') THEN measured_at - to_minutes(
        (time_zone[2:3]::INTEGER * 60 + time_zone[5:6]::INTEGER) * if(time_zone[1] = '-', -1, 1)
    ) END AS measured_utc
FROM (SELECT *, CASE WHEN outcome = 'reading' THEN doc END AS reading FROM feed_calls)
WHERE feed = 'air'
