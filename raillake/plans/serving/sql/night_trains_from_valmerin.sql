-- The first page of night services from French stations named like Valmerin.
SELECT row_number() OVER (ORDER BY heure_depart, trip_id) AS position, count(*) OVER () AS total, *
FROM services_view
WHERE lower(gare_origine) LIKE '%valmerin%' AND service_type = 'Nuit' AND pays_origine = 'FR'
QUALIFY position <= 50
