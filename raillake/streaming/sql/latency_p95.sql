-- The p95 latency per handler over a sliding five minutes, interpolated from fixed buckets.
WITH buckets AS (
    SELECT
        window_start, handler, low, high,
        count(*) AS requests,
        count(*) FILTER (duration_s <= high) AS counted,
        count(*) FILTER (duration_s <= low AND low > 0) AS below
    FROM windowed_requests, (VALUES (0, 0.1), (0.1, 0.5), (0.5, 1), (1, 2.5), (2.5, 5)) AS bounds(low, high)
    WHERE duration_s IS NOT NULL
    GROUP BY window_start, handler, low, high
)
SELECT
    window_start,
    handler,
    requests,
    coalesce(
        arg_min(low + (high - low) * (0.95 * requests - below) / (counted - below), high)
            FILTER (20 * counted >= 19 * requests),
        5
    ) AS p95_s
FROM buckets
GROUP BY window_start, handler, requests
