-- Stations in order of first appearance, origins first.
SELECT row_number() OVER (ORDER BY min([side, row_id])) AS id_gare, nom_gare, code_pays
FROM (
    SELECT 0 AS side, row_id, origin_stop_name AS nom_gare, origin_country AS code_pays
    FROM loadable_trips
    UNION ALL
    SELECT 1, row_id, destination_stop_name, destination_country
    FROM loadable_trips
)
GROUP BY nom_gare, code_pays
