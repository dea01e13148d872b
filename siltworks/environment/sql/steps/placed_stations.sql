-- uses: stations
SELECT station_id, aqi, radians(latitude::DOUBLE) AS lat, radians(longitude::DOUBLE) AS lng
FROM stations
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
