-- Absent and unreadable values of first rows, per file and tracked column.
WITH cells AS (
    SELECT
        parsed.file_name,
        unnest([
            'origin_stop_name', 'destination_stop_name', 'departure_time', 'arrival_time',
            'distance_km', 'total_emission_gco2e'
        ]) AS column_name,
        unnest([
            raw.origin_stop_name, raw.destination_stop_name, raw.departure_time, raw.arrival_time,
            raw.distance_km, raw.total_emission_gco2e
        ]) AS received,
        unnest([
            parsed.origin_stop_name, parsed.destination_stop_name, parsed.departure_time,
            parsed.arrival_time, parsed.distance_km::VARCHAR, parsed.total_emission_gco2e::VARCHAR
        ]) AS understood
    FROM standardised_rows AS parsed JOIN trip_exports AS raw USING (row_id)
    WHERE row_id = first_row_id
)
SELECT
    file_name,
    column_name,
    count(*) AS rows_checked,
    count(*) - count(received) AS absent,
    count(received) - count(understood) AS unreadable,
    100 * count(understood) / count(*) AS filled_pct
FROM cells
GROUP BY file_name, column_name
