-- The fields of each current night-train record.
SELECT
    record_key,
    doc_id,
    record_json ->> 'is_active' AS is_active,
    record_json ->> 'agency_id' AS agency_id,
    coalesce(record_json ->> 'service_id', '') AS service_id,
    coalesce(record_json ->> 'trip_origin', '') AS origin_stop_name,
    coalesce(record_json ->> 'trip_headsign', '') AS destination_stop_name,
    coalesce(record_json ->> 'origin_departure_time', '')[12:16] AS departure_time,
    coalesce(record_json ->> 'destination_arrival_time', '')[12:16] AS arrival_time
FROM night_records
WHERE file_name = 'trips.json'
