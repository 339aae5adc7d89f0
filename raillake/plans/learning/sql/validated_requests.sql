-- The outcome and the values of each prediction request.
WITH bodies AS (
    SELECT DISTINCT request_id, if(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL) AS body
    FROM api_requests
    WHERE handler = '/predict'
),
fields AS (
    SELECT
        request_id,
        body,
        ['distance_km', 'duree_h', 'type_train', 'service_type', 'nom_operateur', 'pays_origine',
            'pays_destination'] AS names,
        [
            name FOR name IN names IF if(
                name IN ('distance_km', 'duree_h'),
                regexp_full_match(body ->> name, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                    AND isfinite(TRY_CAST(body ->> name AS DOUBLE)),
                json_type(body, '$.' || name) = 'VARCHAR'
            ) IS NOT TRUE
        ][1] AS first_bad,
        if(first_bad IS NULL, body, NULL) AS valid
    FROM bodies
)
SELECT
    request_id,
    CASE WHEN body IS NULL THEN 'malformed' WHEN valid IS NULL THEN 'invalid' ELSE 'ok' END AS outcome,
    if(outcome = 'invalid', first_bad, NULL) AS bad_field,
    (valid ->> 'distance_km')::DOUBLE AS distance_km,
    (valid ->> 'duree_h')::DOUBLE AS duree_h,
    valid ->> 'type_train' AS type_train,
    valid ->> 'service_type' AS service_type,
    valid ->> 'nom_operateur' AS nom_operateur,
    valid ->> 'pays_origine' AS pays_origine,
    valid ->> 'pays_destination' AS pays_destination
FROM fields
