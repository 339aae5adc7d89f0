-- The first row of each trip, if it is complete.
SELECT * EXCLUDE (file_name, exported_at, first_row_id, missing_columns, missing_cells)
FROM standardised_rows
WHERE row_id = first_row_id AND missing_columns = ''
