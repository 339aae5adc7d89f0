-- Pairs of stations linked by a night train, beside their day offer.
SELECT
    ends[1][1] AS gare_a,
    ends[1][2] AS pays_a,
    ends[2][1] AS gare_b,
    ends[2][2] AS pays_b,
    count(*) FILTER (service_type = 'Nuit') AS nb_nuit,
    count(*) FILTER (service_type = 'Jour') AS nb_jour,
    min(duree_h) FILTER (service_type = 'Nuit') AS fastest_nuit_h,
    min(duree_h) FILTER (service_type = 'Jour') AS fastest_jour_h,
    nb_jour = 0 AS night_only
FROM (
    SELECT *, list_sort([[gare_origine, pays_origine], [gare_destination, pays_destination]]) AS ends
    FROM services_view
)
GROUP BY ends
HAVING nb_nuit > 0
