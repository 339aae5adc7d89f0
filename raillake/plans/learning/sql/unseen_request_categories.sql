-- Categories that valid prediction requests name and the modelling table lacks.
SELECT column_name AS feature, text AS group_value, count(*) AS nb_requests
FROM request_cells ANTI JOIN dataset_cells USING (column_name, text)
WHERE column_name NOT IN ('distance_km', 'duree_h')
GROUP BY column_name, text
