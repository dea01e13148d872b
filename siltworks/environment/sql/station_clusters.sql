-- uses: placed_stations
WITH RECURSIVE links AS (
    SELECT a.station_id AS here, b.station_id AS there
    FROM placed_stations a
    JOIN placed_stations b ON 2 * 6371 * asin(sqrt(least(1,
        sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ** 2
    ))) <= 3
), reachable(station_id, reached) AS (
    SELECT station_id, station_id FROM placed_stations
    UNION
    SELECT station_id, there FROM reachable JOIN links ON here = reached
)
SELECT station_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY ALL
