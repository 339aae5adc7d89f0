-- Requests per status class over a sliding five minutes.
SELECT
    window_start,
    status_class,
    count(*) AS requests,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS share_pct
FROM windowed_requests
GROUP BY window_start, status_class
