-- The number of matches of each logged search.
SELECT request_id, accepted, if(accepted, coalesce(matches, 0), NULL) AS total
FROM logged_searches
LEFT JOIN (SELECT filters, count(*) AS matches FROM search_matches GROUP BY filters) USING (filters)
