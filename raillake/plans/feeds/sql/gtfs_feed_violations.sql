-- Offending rows per check of a GTFS feed.
SELECT 'route_unknown_agency' AS check_name, count(*) AS violations
FROM gtfs_routes ANTI JOIN gtfs_agency USING (agency_id)
UNION ALL
SELECT 'trip_unknown_route', count(*) FROM gtfs_trips ANTI JOIN gtfs_routes USING (route_id)
UNION ALL
SELECT 'trip_unknown_service', count(*) FROM gtfs_trips ANTI JOIN gtfs_calendar_dates USING (service_id)
UNION ALL
SELECT 'trip_without_calls', count(*) FROM gtfs_trips ANTI JOIN gtfs_stop_times USING (trip_id)
UNION ALL
SELECT 'trip_repeated', count(*) - count(DISTINCT trip_id) FROM gtfs_trips
UNION ALL
SELECT 'call_unknown_trip', count(*) FROM gtfs_stop_times ANTI JOIN gtfs_trips USING (trip_id)
UNION ALL
SELECT 'call_unknown_stop', count(*) FROM gtfs_stop_times ANTI JOIN gtfs_stops USING (stop_id)
UNION ALL
SELECT 'call_repeated', count(*) - count(DISTINCT (trip_id, stop_sequence)) FROM gtfs_stop_times
UNION ALL
SELECT 'call_bad_time', count(*) FROM gtfs_stop_times
WHERE NOT regexp_full_match(arrival_time, '\d?\d:\d\d:\d\d')
    OR NOT regexp_full_match(departure_time, '\d?\d:\d\d:\d\d')
UNION ALL
SELECT 'date_invalid', count(*) FROM gtfs_calendar_dates
WHERE NOT regexp_full_match(service_date, '\d{8}') OR try_strptime(service_date, '%Y%m%d') IS NULL
UNION ALL
SELECT 'stop_bad_position', count(*) FROM gtfs_stops
WHERE (abs(stop_lat) <= 90 AND abs(stop_lon) <= 180) IS NOT TRUE
