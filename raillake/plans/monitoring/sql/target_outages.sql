-- Each run of failed scrapes with its recovery.
SELECT
    instance,
    min(scraped_at) AS down_from,
    recovered_at,
    count(*) AS failed_scrapes,
    (epoch_us(recovered_at) - epoch_us(min(scraped_at))) / 1e6 AS down_seconds
FROM (
    SELECT
        *,
        min(scraped_at) FILTER (state = 1) OVER (PARTITION BY instance ORDER BY scraped_at DESC)
            AS recovered_at
    FROM up_samples
)
WHERE state = 0
GROUP BY instance, recovered_at
