SELECT a.code_iso3 AS country, b.code_iso3 AS neighbour
FROM countries a
JOIN countries b ON list_contains(a.borders, b.code_iso3) OR list_contains(b.borders, a.code_iso3)
