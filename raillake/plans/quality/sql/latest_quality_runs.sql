-- The 20 latest runs with their fill rate and change in retention.
SELECT
    row_number() OVER newest_first AS position,
    * REPLACE (taux_completude_pct::DOUBLE AS taux_completude_pct),
    100 - 100 * nb_valeurs_manquantes / nullif(6 * nb_lignes_lues, 0) AS taux_champs_pct,
    (taux_completude_pct - lead(taux_completude_pct) OVER newest_first)::DOUBLE AS completude_change
FROM quality_log
WINDOW newest_first AS (ORDER BY date_execution DESC, id_log DESC)
QUALIFY position <= 20
