-- uses: country_arrays feed_calls
WITH asked (task, members) AS (
    VALUES
        ('basic', 'name capital region subregion area population'),
        ('geo', 'latlng landlocked borders'),
        ('culture', 'ccn3 languages currencies timezones flag flags independent unMember'),
        ('political', 'ccn3 independent unMember'),
        ('wide', 'name capital region subregion area population latlng flags'),
        ('region', 'region subregion area population landlocked independent unMember')
), nested (task, parent, members) AS (
    VALUES
        ('basic', 'name.', 'common official nativeName'),
        ('wide', 'name.', 'common official nativeName'),
        ('culture', 'flags.', 'svg'),
        ('wide', 'flags.', 'svg')
), opened (task, parent, members) AS (
    FROM (VALUES
        ('weather', '', 'latitude longitude current'),
        ('weather', 'current.',
            'time temperature_2m relative_humidity_2m precipitation wind_speed_10m weather_code'),
        ('air', '', 'data'),
        ('air', 'data.', 'idx time city aqi dominentpol iaqi'),
        ('air', 'data.time.', 's'),
        ('air', 'data.city.', 'name geo'),
        ('air', 'data.iaqi.', 'pm25 pm10 o3 no2 so2 co t h p w')
    )
    UNION ALL
    SELECT 'air', 'data.iaqi.' || unnest(split('pm25 pm10 o3 no2 so2 co t h p w', ' ')) || '.', 'v'
), sent AS (
    SELECT task, response_id, run_ts, '' AS parent, 'cca2 cca3 ' || members AS members,
        unnest(flatten(json_keys(body, '$[*]'))) AS name
    FROM country_arrays JOIN asked ON task = field_set
    UNION ALL
    SELECT task, response_id, run_ts, parent, members, unnest(flatten(
        if(parent = 'name.', json_keys(body, '$[*].name'), json_keys(body, '$[*].flags'))))
    FROM country_arrays JOIN nested ON task = field_set
    UNION ALL
    SELECT task, response_id, run_ts, parent, members,
        unnest(json_keys(doc, rtrim('$.' || parent, '.')))
    FROM feed_calls JOIN opened ON task = feed
    WHERE ok
)
SELECT task, parent || name AS member, count(DISTINCT response_id) AS responses,
    min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts
FROM sent
WHERE NOT list_contains(split(members, ' '), name)
GROUP BY ALL
