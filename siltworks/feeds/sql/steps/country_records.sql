-- uses: country_arrays
SELECT
    response_id, run_ts, execution_id, field_set, region_name, position::INTEGER AS position,
    CASE
        WHEN json_type(e) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN field_set IN ('basic', 'wide') AND json_type(e, '$.name') <> 'OBJECT' THEN 'bad_name'
        WHEN field_set IN ('geo', 'wide') AND json_type(e, '$.latlng') <> 'ARRAY' THEN 'bad_latlng'
        WHEN field_set IN ('culture', 'wide') AND json_type(e, '$.flags') <> 'OBJECT'
            THEN 'bad_flags'
    END AS reason,
    if(json_type(e, '$.cca2') IN ('OBJECT', 'ARRAY'), NULL, e ->> '$.cca2') AS code_iso2,
    if(json_type(e, '$.cca3') IN ('OBJECT', 'ARRAY'), NULL, e ->> '$.cca3') AS code_iso3,
    if(json_type(e, '$.ccn3') IN ('OBJECT', 'ARRAY'), NULL, e ->> '$.ccn3') AS code_numeric,
    if(json_type(e, '$.name.common') IN ('OBJECT', 'ARRAY'), NULL, e ->> '$.name.common')
        AS name_common,
    if(json_type(e, '$.name.official') IN ('OBJECT', 'ARRAY'), NULL, e ->> '$.name.official')
        AS name_official,
    list_sort(coalesce(json_keys(e, '$.name.nativeName'), [])) AS native_languages,
    [if(json_type(x) IN ('OBJECT', 'ARRAY'), NULL, x ->> '$')
        FOR x IN json_extract(e, '$.capital[*]')] AS capital,
    if(json_type(e, '$.region') IN ('OBJECT', 'ARRAY'), NULL, e ->> '$.region') AS region,
    if(json_type(e, '$.subregion') IN ('OBJECT', 'ARRAY'), NULL, e ->> '$.subregion') AS subregion,
    try_cast(e ->> '$.latlng[0]' AS DECIMAL(10, 6)) AS latitude,
    try_cast(e ->> '$.latlng[1]' AS DECIMAL(10, 6)) AS longitude,
    try_cast(e ->> '$.area' AS DECIMAL(15, 2)) AS area,
    try_cast(e ->> '$.area' AS DECIMAL(31, 18)) AS exact_area,
    try_cast(e ->> '$.landlocked' AS BOOLEAN) AS landlocked,
    try_cast(e ->> '$.population' AS BIGINT) AS population,
    list_sort(coalesce(json_keys(e, '$.languages'), [])) AS language_codes,
    list_sort(coalesce(json_keys(e, '$.currencies'), [])) AS currency_codes,
    [if(json_type(x) IN ('OBJECT', 'ARRAY'), NULL, x ->> '$')
        FOR x IN json_extract(e, '$.timezones[*]')] AS timezones,
    [if(json_type(x) IN ('OBJECT', 'ARRAY'), NULL, x ->> '$')
        FOR x IN json_extract(e, '$.borders[*]')] AS borders,
    if(json_type(e, '$.flag') IN ('OBJECT', 'ARRAY'), NULL, e ->> '$.flag') AS flag_emoji,
    if(json_type(e, '$.flags.svg') IN ('OBJECT', 'ARRAY'), NULL, e ->> '$.flags.svg') AS flag_svg,
    try_cast(e ->> '$.independent' AS BOOLEAN) AS independent,
    try_cast(e ->> '$.unMember' AS BOOLEAN) AS un_member
FROM (
    SELECT * EXCLUDE (body), unnest(body -> '$[*]') AS e,
        unnest(range(json_array_length(body)::BIGINT)) AS position
    FROM country_arrays
)
