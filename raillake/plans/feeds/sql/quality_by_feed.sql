-- The quality figures of each feed, when the files of the raw rows are feeds.
SELECT
    file_name AS feed,
    count(*) AS nb_lignes_lues,
    count(*) FILTER (row_id = first_row_id AND missing_columns = '') AS nb_lignes_chargees,
    count(*) FILTER (row_id <> first_row_id) AS nb_doublons_supprimes,
    coalesce(sum(missing_cells) FILTER (row_id = first_row_id), 0)::BIGINT AS nb_valeurs_manquantes,
    round_even(10000 * nb_lignes_chargees / nb_lignes_lues, 0) / 100 AS taux_completude_pct
FROM standardised_rows
GROUP BY file_name
