-- The GTFS feed as flat trips.
WITH measured AS (
    SELECT
        * EXCLUDE (departure_time, arrival_time),
        CASE
            WHEN regexp_full_match(COLUMNS('_time$'), '\d?\d:\d\d:\d\d')
            THEN left(lpad(COLUMNS('_time$'), 8, '0'), 5)
        END,
        CASE WHEN isfinite(origin_lat + origin_lon + destination_lat + destination_lon) THEN
            round_even(20 * 6371 * asin(sqrt(least(1, greatest(0,
                sin(radians(destination_lat - origin_lat) / 2) ** 2
                + cos(radians(origin_lat)) * cos(radians(destination_lat))
                    * sin(radians(destination_lon - origin_lon) / 2) ** 2
            )))), 0) / 10
        END AS distance_km
    FROM gtfs_rail_trips JOIN gtfs_trip_endpoints USING (trip_id)
),
abroad AS (SELECT code, mapped FROM code_lists WHERE list_name = 'foreign_station')
SELECT
    line_no, trip_id, 'National' AS agency_name, route_name, train_type,
    CASE arrival_time[:2]::INT >= 24 WHEN true THEN 'Nuit' WHEN false THEN 'Jour' END AS service_type,
    origin_stop_name,
    coalesce((SELECT mapped FROM abroad WHERE code = origin_stop_name), 'FR') AS origin_country,
    destination_stop_name,
    coalesce((SELECT mapped FROM abroad WHERE code = destination_stop_name), 'FR') AS destination_country,
    departure_time, arrival_time, distance_km,
    round(
        arrival_time[:2]::INT - departure_time[:2]::INT
        + (arrival_time[4:]::INT - departure_time[4:]::INT) / 60, 2
    ) AS duration_h,
    emission_gco2e_pkm,
    round_even(distance_km * emission_gco2e_pkm * 100, 0) / 100 AS total_emission_gco2e,
    coalesce(frequency_per_week, 1)::DOUBLE AS frequency_per_week,
    'gtfs' AS source_dataset,
    NULL::VARCHAR AS traction
FROM measured LEFT JOIN gtfs_service_frequency USING (service_id)
