-- Every service as one readable row.
SELECT
    trip_id, nom_ligne, type_train, nom_operateur,
    origin.nom_gare AS gare_origine,
    origin.code_pays AS pays_origine,
    origin_country.nom_pays AS nom_pays_origine,
    destination.nom_gare AS gare_destination,
    destination.code_pays AS pays_destination,
    destination_country.nom_pays AS nom_pays_destination,
    service_type, heure_depart, heure_arrivee,
    COLUMNS('_km|_h$|gco2e')::DOUBLE,
    frequence_semaine::INT AS frequence_semaine,
    traction, nom_source
FROM fact_service
JOIN dim_line USING (id_ligne)
JOIN dim_operator USING (id_operateur)
JOIN dim_source USING (id_source)
JOIN dim_station AS origin ON origin.id_gare = id_gare_origine
JOIN dim_station AS destination ON destination.id_gare = id_gare_destination
JOIN dim_country AS origin_country ON origin_country.code_pays = origin.code_pays
JOIN dim_country AS destination_country ON destination_country.code_pays = destination.code_pays
