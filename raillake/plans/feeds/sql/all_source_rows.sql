-- The rows of both feeds followed by the exported ones.
SELECT * REPLACE (row_number() OVER (ORDER BY file_name = 'exports', row_id) AS row_id)
FROM (
    SELECT * FROM feed_rows
    UNION ALL BY NAME
    SELECT * REPLACE ('exports' AS file_name) FROM trip_exports
)
