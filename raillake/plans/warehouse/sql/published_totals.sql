-- Services, lines, origins and kilometres per source and service type.
SELECT
    nom_source,
    service_type,
    count(*) AS nb_dessertes,
    count(DISTINCT id_ligne) AS nb_lignes,
    count(DISTINCT id_gare_origine) AS nb_gares_origine,
    sum(distance_km)::DOUBLE AS total_km
FROM fact_service JOIN dim_source USING (id_source)
GROUP BY nom_source, service_type
