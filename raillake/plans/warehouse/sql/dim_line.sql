-- Lines in order of first appearance, with the train type of their first trip.
SELECT
    row_number() OVER (ORDER BY min(row_id)) AS id_ligne,
    route_name AS nom_ligne,
    arg_min(train_type, row_id) AS type_train,
    id_operateur
FROM loadable_trips JOIN dim_operator ON nom_operateur = agency_name
GROUP BY route_name, id_operateur
