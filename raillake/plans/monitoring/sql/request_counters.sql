-- Cumulative request counters at each five-second tick at which they rise.
SELECT
    *,
    (sum(added) OVER (PARTITION BY instance, handler, status_class ORDER BY tick))::BIGINT AS requests_total
FROM (
    SELECT
        instance, handler, status_class,
        to_timestamp((epoch_us(ts) + 4999999) // 5000000 * 5) AS tick,
        count(*) AS added
    FROM distinct_requests
    GROUP BY ALL
)
