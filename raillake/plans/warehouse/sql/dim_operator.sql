-- Operators in order of first appearance.
SELECT row_number() OVER (ORDER BY min(row_id)) AS id_operateur, agency_name AS nom_operateur
FROM loadable_trips
GROUP BY agency_name
