-- The filters that find nothing, most asked for first.
SELECT
    *,
    count(*) AS nb_requests,
    row_number() OVER (
        ORDER BY
            count(*) DESC, ville_depart, ville_arrivee, type_train, service_type, pays_origine, pays_destination
    ) AS position
FROM (
    SELECT
        regexp_replace(filters.depart, '%+', '%', 'g') AS ville_depart,
        regexp_replace(filters.arrivee, '%+', '%', 'g') AS ville_arrivee,
        regexp_replace(filters.train, '%+', '%', 'g') AS type_train,
        filters.service AS service_type,
        filters.origine AS pays_origine,
        filters.destination AS pays_destination
    FROM logged_searches JOIN search_totals USING (request_id)
    WHERE total = 0
)
GROUP BY ville_depart, ville_arrivee, type_train, service_type, pays_origine, pays_destination
