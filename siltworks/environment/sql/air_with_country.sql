-- uses: countries_by_iso2
SELECT station_id, measured_at, country_code, aqi, code_iso3, name_common, region, subregion,
    population
FROM air_history
LEFT JOIN countries_by_iso2 ON code_iso2 = country_code
