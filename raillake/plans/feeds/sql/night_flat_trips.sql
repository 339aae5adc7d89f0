-- The night-train feed as flat trips.
WITH kept AS (
    SELECT
        *,
        TRY_CAST(arrival_time[:2] AS INT) * 60 + TRY_CAST(arrival_time[4:] AS INT)
            - TRY_CAST(departure_time[:2] AS INT) * 60 - TRY_CAST(departure_time[4:] AS INT) AS minutes
    FROM night_trip_records JOIN night_trip_screening USING (record_key, doc_id)
    WHERE outcome = 'kept'
)
SELECT
    'BOT_' || kept.record_key AS trip_id,
    if(json_exists(agency.record_json, 'agency_name'), agency.record_json ->> 'agency_name', agency_id)
        AS agency_name,
    origin_stop_name || ' - ' || destination_stop_name AS route_name,
    'Train de nuit international' AS train_type,
    'Nuit' AS service_type,
    origin_stop_name, a.country AS origin_country,
    destination_stop_name, b.country AS destination_country,
    departure_time, arrival_time,
    CASE WHEN isfinite(a.lat + a.lon + b.lat + b.lon) THEN
        round_even(20 * 6371 * asin(sqrt(least(1, greatest(0,
            sin(radians(b.lat - a.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
        )))), 0) / 10
    END AS distance_km,
    round(if(minutes > 0, minutes, minutes + 1440) / 60, 2) AS duration_h,
    4::DOUBLE AS emission_gco2e_pkm,
    distance_km * 4 AS total_emission_gco2e,
    frequency_per_week,
    'night' AS source_dataset,
    NULL::VARCHAR AS traction
FROM kept
JOIN night_stops AS a ON a.stop_name = origin_stop_name
JOIN night_stops AS b ON b.stop_name = destination_stop_name
JOIN running_day_frequencies USING (service_id)
LEFT JOIN night_records AS agency ON agency.file_name = 'agencies.json' AND agency.record_key = agency_id
