-- Every feature of each valid prediction request as text.
SELECT request_id, column_name, text
FROM (
    SELECT
        request_id,
        COLUMNS(* EXCLUDE (request_id, outcome, bad_field))::VARCHAR,
        (pays_origine = pays_destination)::VARCHAR AS trajet_domestique
    FROM validated_requests
    WHERE outcome = 'ok'
)
UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE (request_id))))
