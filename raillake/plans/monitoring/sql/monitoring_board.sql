-- The five supervision panels.
WITH requests AS (SELECT * FROM windowed_steps WHERE metric = 'http_requests_total')
SELECT 'request_rate' AS panel, tick, handler AS label, sum(step) / 60 AS panel_value
FROM requests
WHERE ticks_later < 6
GROUP BY tick, handler
UNION ALL
SELECT 'status_increase', tick, status, sum(step) FROM requests GROUP BY tick, status
UNION ALL
SELECT 'error_ratio', tick, 'all', sum(if(status LIKE '5__', step, 0)) / greatest(sum(step), 1e-9)
FROM requests
GROUP BY tick
UNION ALL
SELECT 'latency_p95', tick, handler, p95_s FROM bucket_latency_p95
UNION ALL
SELECT
    'up',
    to_timestamp(((epoch_us(scraped_at) + 9999999) // 10000000 + ticks_later) * 10) AS tick,
    instance,
    last(sample_value ORDER BY scraped_at, sample_value)
FROM metric_samples, range(30) AS later(ticks_later)
WHERE metric = 'up' AND isfinite(sample_value)
GROUP BY tick, instance
