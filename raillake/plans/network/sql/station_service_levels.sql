-- How well each station is served.
WITH leaving AS (
    SELECT
        id_gare_origine AS id_gare,
        count(*) AS services,
        count(*) FILTER (service_type = 'Nuit') AS by_night,
        count(DISTINCT id_gare_destination) AS reached,
        sum(frequence_semaine)::BIGINT AS weekly
    FROM fact_service
    GROUP BY ALL
),
arriving AS (SELECT id_gare_destination AS id_gare, count(*) AS services FROM fact_service GROUP BY ALL)
SELECT
    nom_gare,
    code_pays,
    coalesce(leaving.services, 0) AS departures,
    coalesce(arriving.services, 0) AS arrivals,
    coalesce(by_night, 0) AS night_departures,
    coalesce(reached, 0) AS destinations,
    coalesce(weekly, 0) AS weekly_departures,
    weekly_departures < 7 AS underserved
FROM dim_station LEFT JOIN leaving USING (id_gare) LEFT JOIN arriving USING (id_gare)
