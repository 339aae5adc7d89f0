-- Operators ranked by their services.
SELECT
    nom_operateur,
    count(*) AS nb_dessertes,
    row_number() OVER (ORDER BY count(*) DESC, nom_operateur) AS position
FROM services_view
GROUP BY nom_operateur
