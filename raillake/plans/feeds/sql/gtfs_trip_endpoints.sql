-- The first and last known values along each rail trip that is no loop.
SELECT
    trip_id,
    any_value(stop_name ORDER BY stop_sequence) AS origin_stop_name,
    any_value(stop_lat ORDER BY stop_sequence) AS origin_lat,
    any_value(stop_lon ORDER BY stop_sequence) AS origin_lon,
    any_value(departure_time ORDER BY stop_sequence) AS departure_time,
    any_value(stop_name ORDER BY stop_sequence DESC) AS destination_stop_name,
    any_value(stop_lat ORDER BY stop_sequence DESC) AS destination_lat,
    any_value(stop_lon ORDER BY stop_sequence DESC) AS destination_lon,
    any_value(arrival_time ORDER BY stop_sequence DESC) AS arrival_time
FROM gtfs_stop_times JOIN gtfs_stops USING (stop_id) SEMI JOIN gtfs_rail_trips USING (trip_id)
GROUP BY trip_id
HAVING (origin_stop_name = destination_stop_name) IS NOT TRUE
