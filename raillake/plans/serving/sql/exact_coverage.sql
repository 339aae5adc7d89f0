-- The distinct stations and links that the coverage job estimates.
SELECT
    scope,
    label,
    count(*) AS nb_dessertes,
    len(list_distinct(list(origin) || list(destination))) AS stations,
    count(DISTINCT (origin, destination)) AS links
FROM (
    SELECT
        unnest(['operateur', 'pays', 'all']) AS scope,
        unnest([nom_operateur, pays_origine, 'all']) AS label,
        pays_origine || gare_origine AS origin,
        pays_destination || gare_destination AS destination
    FROM services_view
)
GROUP BY scope, label
