-- The increase of each counter from one sample to the next.
SELECT
    instance, metric, handler, status, le, scraped_at,
    if(sample_value < previous_value, sample_value, sample_value - previous_value) AS step,
    sample_value < previous_value AS is_reset,
    (epoch_us(scraped_at) - epoch_us(previous_at)) / 1e6 AS gap_s
FROM (
    SELECT *, lag(sample_value) OVER series AS previous_value, lag(scraped_at) OVER series AS previous_at
    FROM counter_samples
    WINDOW series AS (PARTITION BY instance, metric, handler, status, le ORDER BY scraped_at)
)
WHERE previous_at IS NOT NULL
