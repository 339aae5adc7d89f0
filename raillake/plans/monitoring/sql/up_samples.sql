-- One value, 0 or 1, per scraped server and instant.
SELECT instance, scraped_at, max(sample_value)::INT AS state
FROM metric_samples
WHERE metric = 'up' AND sample_value IN (0, 1)
GROUP BY ALL
