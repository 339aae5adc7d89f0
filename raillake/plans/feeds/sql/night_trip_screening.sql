-- Whether each night-train record is usable, or why not.
SELECT
    record_key,
    doc_id,
    CASE
        WHEN is_active IS DISTINCT FROM 'Y' THEN 'inactive'
        WHEN '' IN (origin_stop_name, destination_stop_name) THEN 'no_endpoint'
        WHEN origin_stop_name NOT IN (SELECT stop_name FROM night_stops)
            OR destination_stop_name NOT IN (SELECT stop_name FROM night_stops) THEN 'unknown_stop'
        WHEN NOT regexp_full_match(departure_time, '\d\d:\d\d')
            OR NOT regexp_full_match(arrival_time, '\d\d:\d\d') THEN 'no_time'
        ELSE 'kept'
    END AS outcome
FROM night_trip_records
