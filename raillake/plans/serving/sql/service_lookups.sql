-- The service that each logged lookup asked for.
SELECT request_id, services_view.trip_id IS NOT NULL AS found, * EXCLUDE (request_id)
FROM (
    SELECT DISTINCT request_id, url_path[12:] AS trip_id
    FROM api_requests
    WHERE handler = '/dessertes/{trip_id}'
)
LEFT JOIN services_view USING (trip_id)
