-- Train types ranked by their mean weekly frequency.
SELECT
    type_train,
    count(*) AS nb_dessertes,
    sum(frequence_semaine)::DOUBLE / count(*) AS mean_frequency,
    row_number() OVER (ORDER BY mean_frequency DESC, type_train) AS position
FROM frequency_dataset
GROUP BY type_train
