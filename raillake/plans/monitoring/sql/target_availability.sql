-- Every five-second slot in the life of each scraped server.
WITH seen AS (
    SELECT instance, epoch_us(scraped_at) // 5000000 AS slot, max(if(sample_value = 1, 1, 0)) AS state
    FROM metric_samples
    WHERE metric = 'up'
    GROUP BY ALL
)
SELECT
    instance,
    to_timestamp(slot * 5) AS slot_start,
    state IS NOT NULL AS scraped,
    coalesce(state, 0) AS is_up
FROM (SELECT instance, unnest(generate_series(min(slot), max(slot))) AS slot FROM seen GROUP BY instance)
LEFT JOIN seen USING (instance, slot)
