-- Lines whose trips have several train types.
WITH trips AS (
    SELECT
        route_name, agency_name, train_type,
        first_value(train_type) OVER (PARTITION BY route_name, agency_name ORDER BY row_id) AS kept,
        count(*) OVER (PARTITION BY route_name, agency_name, train_type) AS alike
    FROM loadable_trips
)
SELECT
    route_name AS nom_ligne,
    agency_name AS nom_operateur,
    kept AS type_train,
    count(DISTINCT train_type) AS nb_types,
    count(*) AS nb_dessertes,
    count(*) FILTER (train_type <> kept) AS nb_relabelled,
    first(train_type ORDER BY alike DESC, train_type) AS commonest_type
FROM trips
GROUP BY route_name, agency_name, kept
HAVING nb_types > 1
