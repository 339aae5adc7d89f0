-- The flat trips of both feeds in the form of export rows, each feed being a file.
SELECT
    row_number() OVER (ORDER BY file_name, line_no, trip_id) AS row_id,
    file_name,
    NULL::TIMESTAMPTZ AS exported_at,
    COLUMNS(* EXCLUDE (file_name, line_no))::VARCHAR
FROM (
    SELECT 'gtfs' AS file_name, * FROM gtfs_flat_trips
    UNION ALL BY NAME
    SELECT 'night' AS file_name, * FROM night_flat_trips
)
