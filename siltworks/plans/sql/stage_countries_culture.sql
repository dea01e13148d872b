-- uses: staged_countries
SELECT response_id, position, code_iso2, code_iso3, code_numeric, language_codes, currency_codes,
    timezones, flag_emoji, flag_svg, independent, un_member, execution_id, run_ts AS loaded_at
FROM staged_countries
WHERE field_set = 'culture'
