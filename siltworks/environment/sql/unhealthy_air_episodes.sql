WITH marked AS (
    SELECT station_id, measured_at, aqi, lag(aqi) OVER by_time > 150
        AND measured_at <= lag(measured_at) OVER by_time + INTERVAL 1 HOUR AS continues
    FROM air_history
    WHERE aqi IS NOT NULL
    WINDOW by_time AS (PARTITION BY station_id ORDER BY measured_at)
), episodes AS (
    SELECT *, max(if(continues, NULL, measured_at))
        OVER (PARTITION BY station_id ORDER BY measured_at) AS started_at
    FROM marked
    WHERE aqi > 150
)
SELECT station_id, started_at, max(measured_at) AS ended_at, count(*) AS readings,
    max(aqi) AS peak_aqi, first(measured_at ORDER BY aqi DESC, measured_at) AS peak_at
FROM episodes
GROUP BY ALL
