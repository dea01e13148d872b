-- uses: stations
SELECT request_id, stations.station_id, latitude, longitude, aqi
FROM lookup_requests
JOIN stations ON latitude::DOUBLE BETWEEN least(lat1, lat2) AND greatest(lat1, lat2)
    AND longitude::DOUBLE BETWEEN least(lng1, lng2) AND greatest(lng1, lng2)
WHERE kind = 'bounds' AND isfinite(lat1) AND isfinite(lng1) AND isfinite(lat2) AND isfinite(lng2)
