-- Weekly distance and emissions with subtotals.
SELECT
    CASE grouping(s.service_type, s.type_train) WHEN 0 THEN 'type' WHEN 1 THEN 'service' ELSE 'total' END
        AS grain,
    coalesce(s.service_type, 'all') AS service_type,
    coalesce(s.type_train, 'all') AS type_train,
    count(*) AS nb_dessertes,
    sum(distance_km * frequence_semaine) AS weekly_km,
    sum(emission_totale_gco2e * frequence_semaine) AS weekly_gco2e,
    weekly_gco2e / nullif(weekly_km, 0) AS gco2e_per_km
FROM services_view AS s
WHERE distance_km + emission_totale_gco2e + frequence_semaine IS NOT NULL
GROUP BY ROLLUP (s.service_type, s.type_train)
HAVING count(*) > 0
