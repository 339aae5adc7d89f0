-- The last exported complete version of each trip.
SELECT * EXCLUDE (file_name, first_row_id, missing_columns, missing_cells)
FROM standardised_rows
WHERE missing_columns = ''
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY exported_at DESC, row_id DESC) = 1
