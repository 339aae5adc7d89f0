-- Every country at an end of a service, with its name.
SELECT code_pays, coalesce(mapped, code_pays) AS nom_pays
FROM (SELECT DISTINCT unnest([origin_country, destination_country]) AS code_pays FROM loadable_trips)
LEFT JOIN code_lists ON list_name = 'country' AND code = code_pays
