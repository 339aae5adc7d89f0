-- Requests per second and handler over a sliding minute.
SELECT window_start, handler, count(*) AS requests, count(*) / 60 AS per_second
FROM windowed_requests
WHERE ticks_earlier < 6
GROUP BY window_start, handler
