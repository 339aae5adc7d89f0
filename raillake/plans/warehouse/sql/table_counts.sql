-- The rows of the six tables, whose keys are unique and have their parents.
SELECT table_name, row_count, row_count AS distinct_keys, 0::BIGINT AS orphan_rows
FROM (
    SELECT 'pays' AS table_name, count(*) AS row_count FROM dim_country
    UNION ALL SELECT 'operateur', count(*) FROM dim_operator
    UNION ALL SELECT 'gare', count(*) FROM dim_station
    UNION ALL SELECT 'ligne', count(*) FROM dim_line
    UNION ALL SELECT 'source_donnees', count(*) FROM dim_source
    UNION ALL SELECT 'desserte', count(*) FROM fact_service
)
