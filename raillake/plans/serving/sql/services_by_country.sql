-- Countries ranked by the services that start there.
SELECT
    pays_origine AS code_pays,
    nom_pays_origine AS nom_pays,
    count(*) AS nb_dessertes,
    row_number() OVER (ORDER BY count(*) DESC, pays_origine) AS position
FROM services_view
GROUP BY pays_origine, nom_pays_origine
