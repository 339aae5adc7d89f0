-- The modelling table.
SELECT
    trip_id, service_type, distance_km, duree_h, traction, type_train, nom_operateur,
    pays_origine, pays_destination, pays_origine = pays_destination AS trajet_domestique,
    frequence_semaine
FROM services_view
WHERE distance_km + duree_h + frequence_semaine IS NOT NULL
