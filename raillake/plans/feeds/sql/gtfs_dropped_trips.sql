-- The trips that give no flat trip, with the first reason that applies.
SELECT
    line_no,
    trip_id,
    CASE
        WHEN gtfs_routes.route_id IS NULL THEN 'unknown_route'
        WHEN route_type IS DISTINCT FROM 2 THEN 'not_rail'
        WHEN gtfs_agency.agency_id IS NULL THEN 'unknown_agency'
        WHEN trip_id NOT IN (SELECT trip_id FROM gtfs_stop_times JOIN gtfs_stops USING (stop_id))
            THEN 'no_calls'
        ELSE 'same_endpoints'
    END AS reason
FROM gtfs_trips
LEFT JOIN gtfs_routes USING (route_id)
LEFT JOIN gtfs_agency USING (agency_id)
ANTI JOIN gtfs_flat_trips USING (line_no)
