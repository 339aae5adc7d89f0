-- One finite value per counter series and instant.
SELECT
    instance,
    metric,
    coalesce(handler, 'none') AS handler,
    coalesce(status, 'none') AS status,
    coalesce(le, 'none') AS le,
    scraped_at,
    max(sample_value) AS sample_value
FROM metric_samples
WHERE metric <> 'up' AND isfinite(sample_value)
GROUP BY ALL
