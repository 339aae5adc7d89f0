-- Every service that passes each distinct set of logged filters, found by trying all pairs.
SELECT filters, trip_id, heure_depart
FROM (SELECT DISTINCT filters FROM logged_searches WHERE accepted)
JOIN (
    SELECT *, lower(gare_origine) AS depart, lower(gare_destination) AS arrivee, lower(type_train) AS train
    FROM services_view
)
    ON filters.service IN ('', service_type)
    AND filters.origine IN ('', pays_origine)
    AND filters.destination IN ('', pays_destination)
    AND depart LIKE filters.depart
    AND arrivee LIKE filters.arrivee
    AND train LIKE filters.train
