SELECT 'country' AS source, response_id, execution_id, field_set AS task, region_name AS subject,
    status, if(field_set = 'region', 'record_and_skip', 'fail_task') AS action,
    left(body, 200) AS detail
FROM country_responses
WHERE NOT ok
UNION
SELECT 'feed', response_id, execution_id, feed, city,
    status, if(feed = 'weather', 'record_and_skip', 'skip'), left(body, 200)
FROM feed_responses
WHERE NOT ok
