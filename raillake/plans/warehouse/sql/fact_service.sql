-- Services with their line, stations and source as ids.
SELECT
    trip_id,
    id_ligne,
    origin.id_gare AS id_gare_origine,
    destination.id_gare AS id_gare_destination,
    service_type,
    departure_time AS heure_depart,
    arrival_time AS heure_arrivee,
    TRY_CAST(distance_km::VARCHAR AS DECIMAL(8, 2)) AS distance_km,
    TRY_CAST(duration_h::VARCHAR AS DECIMAL(5, 2)) AS duree_h,
    TRY_CAST(emission_gco2e_pkm::VARCHAR AS DECIMAL(6, 2)) AS emission_gco2e_pkm,
    TRY_CAST(total_emission_gco2e::VARCHAR AS DECIMAL(10, 2)) AS emission_totale_gco2e,
    round_even(frequency_per_week, 0)::SMALLINT AS frequence_semaine,
    traction,
    id_source
FROM loadable_trips
JOIN dim_operator ON nom_operateur = agency_name
JOIN dim_line ON nom_ligne = route_name AND dim_line.id_operateur = dim_operator.id_operateur
JOIN dim_station AS origin
    ON origin.nom_gare = origin_stop_name AND origin.code_pays = origin_country
JOIN dim_station AS destination
    ON destination.nom_gare = destination_stop_name AND destination.code_pays = destination_country
JOIN dim_source ON nom_source = source_dataset
