-- Flat trips per value of a few columns.
SELECT
    *,
    count(*) AS nb_trips,
    row_number() OVER (PARTITION BY feed, column_name ORDER BY count(*) DESC, column_value) AS position
FROM (
    SELECT 'gtfs' AS feed, 'train_type' AS column_name, train_type AS column_value FROM gtfs_flat_trips
    UNION ALL SELECT 'gtfs', 'service_type', service_type FROM gtfs_flat_trips
    UNION ALL SELECT 'night', 'origin_country', origin_country FROM night_flat_trips
)
WHERE column_value IS NOT NULL
GROUP BY feed, column_name, column_value
