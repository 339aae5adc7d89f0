-- The portal's headline figures and its top eight operators and countries.
WITH totals AS (
    SELECT
        count(*) AS services,
        [
            count(*),
            count(*) FILTER (service_type = 'Jour'),
            count(*) FILTER (service_type = 'Nuit'),
            count(DISTINCT pays_origine)
        ] AS amounts
    FROM services_view
)
SELECT
    'headline' AS section,
    position,
    ['total', 'Jour', 'Nuit', 'pays'][position] AS label,
    amounts[position] AS amount,
    if(position IN (2, 3), floor(100 * amount / greatest(services, 1) + 0.5), NULL) AS pct
FROM totals, range(1, 5) AS places(position)
UNION ALL
SELECT 'operateurs', position, nom_operateur, nb_dessertes, 100 * nb_dessertes / max(nb_dessertes) OVER ()
FROM services_by_operator
WHERE position <= 8
UNION ALL
SELECT 'pays', position, nom_pays, nb_dessertes, 100 * nb_dessertes / max(nb_dessertes) OVER ()
FROM services_by_country
WHERE position <= 8
