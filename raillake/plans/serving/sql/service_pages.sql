-- All services in departure order, twenty to a page.
SELECT
    row_number() OVER (ORDER BY heure_depart, trip_id) AS position,
    (position + 19) // 20 AS page,
    trip_id, heure_depart, heure_arrivee, gare_origine, gare_destination, type_train, service_type
FROM services_view
