-- Brands without a train type and train types without an emission factor.
SELECT 'brand' AS list_name, brand_code AS code, count(*) AS nb_trips, arg_min(trip_id, line_no) AS first_trip_id
FROM gtfs_rail_trips
WHERE train_type IS NULL
GROUP BY brand_code
UNION ALL
SELECT 'emission', train_type, count(*), arg_min(trip_id, line_no)
FROM gtfs_rail_trips
WHERE train_type IS NOT NULL AND emission_gco2e_pkm IS NULL
GROUP BY train_type
