-- The nearest GTFS stop within 1000 metres of each night-train station.
WITH pairs AS (
    SELECT
        night_stops.stop_name AS night_stop,
        stop_id,
        gtfs_stops.stop_name,
        round(2 * 6371000 * asin(sqrt(least(1,
            sin(radians(stop_lat - lat) / 2) ** 2
            + cos(radians(lat)) * cos(radians(stop_lat)) * sin(radians(stop_lon - lon) / 2) ** 2
        ))))::INT AS distance_m
    FROM night_stops JOIN gtfs_stops ON stop_lat BETWEEN lat - 0.01 AND lat + 0.01
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND abs(stop_lat) <= 90 AND abs(stop_lon) <= 180
),
nearest AS (
    SELECT *, count(*) OVER (PARTITION BY night_stop) AS candidates
    FROM pairs
    WHERE distance_m <= 1000
    QUALIFY row_number() OVER (PARTITION BY night_stop ORDER BY distance_m, stop_id) = 1
)
SELECT * REPLACE (coalesce(candidates, 0) AS candidates)
FROM (SELECT stop_name AS night_stop FROM night_stops) LEFT JOIN nearest USING (night_stop)
