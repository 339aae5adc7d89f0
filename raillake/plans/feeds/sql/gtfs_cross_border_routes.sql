-- Routes that end abroad.
SELECT route_name, destination_stop_name, destination_country, count(DISTINCT trip_id) AS nb_trips
FROM gtfs_flat_trips
WHERE destination_country <> 'FR'
GROUP BY ALL
