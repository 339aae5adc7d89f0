-- The night-train stations with their readable coordinates.
SELECT
    stop_name,
    country,
    if(regexp_full_match(COLUMNS('lat|lon'), '-?\d+(\.\d+)?(e-?\d+)?'), COLUMNS('lat|lon'), NULL)::DOUBLE
FROM (
    SELECT
        record_key AS stop_name,
        record_json ->> 'stop_country' AS country,
        record_json ->> 'stop_lat' AS lat,
        record_json ->> 'stop_lon' AS lon
    FROM night_records
    WHERE file_name = 'stops.json'
)
