-- The five-minute p95 latency per handler, interpolated from scraped buckets.
WITH counts AS (
    SELECT tick, handler, TRY_CAST(le AS DOUBLE) AS bound, sum(step) AS counted
    FROM windowed_steps
    WHERE metric = 'http_request_duration_seconds_bucket' AND regexp_full_match(le, '-?\d+(\.\d+)?|\+Inf')
    GROUP BY ALL
),
buckets AS (
    SELECT
        *,
        max(counted) FILTER (isinf(bound)) OVER (PARTITION BY tick, handler) AS requests,
        lag(bound) OVER ascending AS lower_bound,
        lag(counted, 1, 0) OVER ascending AS below
    FROM counts
    WINDOW ascending AS (PARTITION BY tick, handler ORDER BY bound)
)
SELECT
    tick,
    handler,
    requests,
    if(
        isinf(bound),
        lower_bound,
        coalesce(lower_bound, 0)
            + (bound - coalesce(lower_bound, 0)) * (0.95 * requests - below) / (counted - below)
    ) AS p95_s
FROM buckets
WHERE requests > 0 AND 20 * counted >= 19 * requests
QUALIFY row_number() OVER (PARTITION BY tick, handler ORDER BY bound) = 1
