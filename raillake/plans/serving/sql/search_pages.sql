-- The page that each accepted search asked for.
SELECT request_id, position, trip_id, heure_depart
FROM (
    SELECT request_id, filters, unnest(generate_series(page_offset + 1, page_offset + page_limit)) AS position
    FROM logged_searches
    WHERE accepted
)
JOIN (
    SELECT *, row_number() OVER (PARTITION BY filters ORDER BY heure_depart, trip_id) AS position
    FROM search_matches
) USING (filters, position)
