SELECT * FROM countries
QUALIFY code_iso3 = min(code_iso3) OVER (PARTITION BY code_iso2)
