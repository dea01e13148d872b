-- The distinct weather and air responses, each with its outcome.
SELECT *,
    CASE
        WHEN NOT ok THEN 'call_failed'
        WHEN feed = 'weather' THEN 'reading'
        WHEN feed <> 'air' THEN NULL
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
        WHEN coalesce(len(json_keys(doc, '$.data')), 0) = 0 THEN 'no_data'
        WHEN (doc ->> '$.data.aqi') = '-' THEN 'no_aqi'
        WHEN coalesce(time_text, '') = '' THEN 'no_time'
        ELSE 'reading'
    END AS outcome,
    CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d(:\d\d)?')
        THEN try_cast(time_text AS TIMESTAMP)
    END AS measured_at
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS doc,
        if(feed = 'air', doc ->> '$.data.time.s', doc ->> '$.current.time') AS time_text
    FROM (SELECT DISTINCT * FROM feed_responses)
)
