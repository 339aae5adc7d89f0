-- The control dashboard's one-row summary.
SELECT
    latest.* EXCLUDE (position, date_execution, completude_change),
    totals.*,
    (SELECT count(*) FROM services_by_operator) AS nb_operateurs,
    (SELECT nom_operateur FROM services_by_operator WHERE position = 1) AS top_operateur,
    (SELECT nb_dessertes FROM services_by_operator WHERE position = 1) AS top_operateur_dessertes,
    (SELECT count(*) FROM services_by_country) AS nb_pays,
    (SELECT coalesce(sum(nb_dessertes), 0)::BIGINT FROM services_by_country WHERE position > 1)
        AS dessertes_autres_pays
FROM (
    SELECT
        count(*) AS nb_dessertes,
        count(*) FILTER (service_type = 'Jour') AS nb_jour,
        count(*) FILTER (service_type = 'Nuit') AS nb_nuit,
        100 * nb_nuit / nullif(nb_dessertes, 0) AS pct_nuit
    FROM services_view
) AS totals
LEFT JOIN latest_quality_runs AS latest ON latest.position = 1
