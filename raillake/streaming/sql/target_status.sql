-- The current state and the availability of each scraped server.
SELECT
    instance,
    max(scraped_at) AS last_scraped_at,
    arg_max(state, scraped_at) AS is_up,
    count(*) AS scrapes,
    avg(state) AS availability,
    max(scraped_at) FILTER (state = 0) AS last_down_at
FROM up_samples
GROUP BY instance
