-- A description of each column of the modelling table.
WITH cells AS (
    SELECT column_name, text
    FROM unnest([
        'trip_id', 'service_type', 'distance_km', 'duree_h', 'traction', 'type_train', 'nom_operateur',
        'pays_origine', 'pays_destination', 'trajet_domestique', 'frequence_semaine'
    ]) AS names(column_name)
    LEFT JOIN dataset_cells USING (column_name)
),
numbers AS (
    SELECT column_name, TRY_CAST(text AS DOUBLE) AS number
    FROM cells
    WHERE column_name IN ('frequence_semaine', 'distance_km', 'duree_h')
),
texts AS (
    SELECT column_name, text, count(text) AS occurrences
    FROM cells
    WHERE column_name NOT IN ('frequence_semaine', 'distance_km', 'duree_h')
    GROUP BY ALL
)
SELECT
    column_name,
    sum(occurrences)::BIGINT AS filled,
    count(text) AS distinct_values,
    first(text ORDER BY occurrences DESC, text) AS top_value,
    nullif(max(occurrences), 0) AS top_count
FROM texts
GROUP BY column_name
UNION ALL BY NAME
SELECT
    column_name,
    count(number) AS filled,
    avg(number) AS mean_value,
    stddev_samp(number) AS std_value,
    min(number) AS min_value,
    quantile_cont(number, 0.25) AS p25,
    quantile_cont(number, 0.5) AS p50,
    quantile_cont(number, 0.75) AS p75,
    max(number) AS max_value
FROM numbers
GROUP BY column_name
