-- Day and night services between each ordered pair of countries.
SELECT
    pays_origine,
    pays_destination,
    count(*) FILTER (service_type = 'Jour') AS nb_jour,
    count(*) FILTER (service_type = 'Nuit') AS nb_nuit,
    coalesce(sum(frequence_semaine) FILTER (service_type = 'Jour'), 0)::BIGINT AS weekly_jour,
    coalesce(sum(frequence_semaine) FILTER (service_type = 'Nuit'), 0)::BIGINT AS weekly_nuit,
    count(DISTINCT nom_operateur) AS nb_operateurs,
    avg(distance_km) AS mean_distance_km,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM services_view
GROUP BY pays_origine, pays_destination
