-- The share of server errors over a sliding five minutes.
SELECT
    window_start,
    count(*) AS requests,
    count(*) FILTER (status_class = '5xx') AS errors,
    errors / requests AS error_ratio
FROM windowed_requests
GROUP BY window_start
