-- Each logged request once, with its labels and its usable duration.
SELECT DISTINCT
    request_id,
    ts,
    instance,
    coalesce(handler, 'none') AS handler,
    if(status BETWEEN 100 AND 599, (status // 100) || 'xx', 'none') AS status_class,
    if(duration_s >= 0 AND isfinite(duration_s), duration_s, NULL) AS duration_s
FROM api_requests
