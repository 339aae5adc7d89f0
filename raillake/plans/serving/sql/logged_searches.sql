-- Each logged search once, with its defaults filled in.
SELECT DISTINCT
    request_id,
    {
        'depart': '%' || lower(coalesce(params.ville_depart, '')) || '%',
        'arrivee': '%' || lower(coalesce(params.ville_arrivee, '')) || '%',
        'train': lower(coalesce(nullif(params.type_train, ''), '%')),
        'service': coalesce(params.service_type, ''),
        'origine': upper(coalesce(params.pays_origine, '')),
        'destination': upper(coalesce(params.pays_destination, ''))
    } AS filters,
    coalesce(params.page_limit, 50)::BIGINT AS page_limit,
    coalesce(params.page_offset, 0)::BIGINT AS page_offset,
    page_limit BETWEEN 1 AND 500 AND page_offset >= 0 AS accepted
FROM api_requests
WHERE handler = '/dessertes'
