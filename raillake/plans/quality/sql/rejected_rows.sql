-- The rows that cleaning removes, with the reason.
SELECT row_id, file_name, trip_id, 'duplicate' AS reason, first_row_id, NULL::VARCHAR AS missing_columns
FROM standardised_rows
WHERE row_id <> first_row_id
UNION ALL
SELECT row_id, file_name, trip_id, 'incomplete', NULL, missing_columns
FROM standardised_rows
WHERE row_id = first_row_id AND missing_columns <> ''
