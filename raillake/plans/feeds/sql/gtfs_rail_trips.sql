-- Trips on rail routes of known agencies, with brand, train type and emission factor.
WITH branded AS (
    SELECT
        line_no, trip_id, service_id, route_long_name AS route_name,
        coalesce(
            [piece FOR piece IN string_split(trip_id, ':') IF regexp_full_match(piece, '\p{Lu}{2,3}')][1],
            'TRN'
        ) AS brand_code
    FROM gtfs_trips JOIN gtfs_routes USING (route_id) JOIN gtfs_agency USING (agency_id)
    WHERE route_type = 2
)
SELECT branded.*, brand.mapped AS train_type, TRY_CAST(emission.mapped AS DOUBLE) AS emission_gco2e_pkm
FROM branded
LEFT JOIN code_lists AS brand ON brand.list_name = 'brand' AND brand.code = brand_code
LEFT JOIN code_lists AS emission ON emission.list_name = 'emission' AND emission.code = brand.mapped
