-- The sorted choices of the search form.
SELECT
    list_name,
    row_number() OVER (PARTITION BY list_name ORDER BY entry_name, entry_code) AS position,
    entry_name,
    entry_code
FROM (
    SELECT 'pays' AS list_name, nom_pays AS entry_name, code_pays AS entry_code FROM dim_country
    UNION SELECT 'operateurs', nom_operateur, id_operateur::VARCHAR FROM dim_operator
    UNION SELECT 'gares', nom_gare, code_pays FROM dim_station
    UNION SELECT 'noms_gares', nom_gare, NULL FROM dim_station
    UNION SELECT 'types_train', type_train, NULL FROM dim_line
)
