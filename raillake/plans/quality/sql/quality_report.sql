-- The five quality figures of a cleaning run.
SELECT
    count(*) AS nb_lignes_lues,
    count(*) FILTER (row_id = first_row_id AND missing_columns = '') AS nb_lignes_chargees,
    count(*) FILTER (row_id <> first_row_id) AS nb_doublons_supprimes,
    coalesce(sum(missing_cells) FILTER (row_id = first_row_id), 0)::BIGINT AS nb_valeurs_manquantes,
    round_even(10000 * nb_lignes_chargees / nullif(nb_lignes_lues, 0), 0) / 100 AS taux_completude_pct
FROM standardised_rows
