-- The standardised numbers and known categories of each valid prediction request.
WITH scales AS (
    SELECT
        column_name,
        avg(TRY_CAST(text AS DOUBLE)) AS mean,
        stddev_pop(TRY_CAST(text AS DOUBLE)) AS deviation
    FROM dataset_cells
    WHERE column_name IN ('distance_km', 'duree_h')
    GROUP BY column_name
)
SELECT
    request_id,
    column_name AS feature,
    (TRY_CAST(text AS DOUBLE) - mean) / if(deviation = 0, 1, deviation) AS encoded
FROM request_cells JOIN scales USING (column_name)
UNION ALL
SELECT request_id, column_name || '=' || text, 1
FROM request_cells SEMI JOIN dataset_cells USING (column_name, text)
WHERE column_name NOT IN ('distance_km', 'duree_h')
