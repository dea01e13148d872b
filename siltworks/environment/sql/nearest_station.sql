-- uses: placed_stations
WITH distances AS (
    SELECT request_id, s.station_id, aqi, 2 * 6371 * asin(sqrt(least(1,
        sin((lat - radians(lat1)) / 2) ** 2
        + cos(lat) * cos(radians(lat1)) * sin((lng - radians(lng1)) / 2) ** 2
    ))) AS distance_km
    FROM (FROM lookup_requests WHERE kind = 'geo' AND abs(lat1) <= 90 AND abs(lng1) <= 180)
    JOIN placed_stations s ON abs(lat - radians(lat1)) < 51 / 6371
)
SELECT request_id, d.station_id, distance_km, aqi
FROM lookup_requests
LEFT JOIN (FROM distances WHERE distance_km <= 50) d USING (request_id)
WHERE kind = 'geo'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY round(distance_km, 9), d.station_id) = 1
