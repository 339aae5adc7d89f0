-- The errors of predicting each row by the mean of its category.
SELECT
    column_name AS feature,
    count(DISTINCT text) AS nb_groups,
    round_even(avg(abs(error)) * 1000, 0) / 1000 AS mae,
    round_even(sqrt(avg(error ** 2)) * 1000, 0) / 1000 AS rmse,
    round_even((1 - avg(error ** 2) / nullif(var_pop(target), 0)) * 1000, 0) / 1000 AS r2
FROM (SELECT *, target - avg(target) OVER (PARTITION BY column_name, text) AS error FROM dataset_cells)
WHERE column_name IN (
    'service_type', 'type_train', 'nom_operateur', 'pays_origine', 'pays_destination', 'trajet_domestique'
)
GROUP BY column_name
