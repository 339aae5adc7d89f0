-- The total increase and the resets of each request counter.
SELECT
    instance,
    handler,
    status,
    count(*) AS samples,
    max(scraped_at) AS last_scraped_at,
    coalesce(sum(step), 0) AS total_increase,
    count(*) FILTER (is_reset) AS resets
FROM counter_samples LEFT JOIN counter_steps USING (instance, metric, handler, status, le, scraped_at)
WHERE metric = 'http_requests_total'
GROUP BY instance, handler, status
