-- Days per week of each service, from its running dates.
SELECT
    service_id,
    count(*) AS run_count,
    min(day) AS first_date,
    max(day) AS last_date,
    greatest((last_date - first_date) / 7, 1) AS span_weeks,
    least(round_even(7 * run_count / greatest(last_date - first_date, 7), 0), 7)::INT AS frequency_per_week
FROM (
    SELECT service_id, try_strptime(service_date, '%Y%m%d')::DATE AS day
    FROM gtfs_calendar_dates
    WHERE exception_type = 1 AND regexp_full_match(service_date, '\d{8}')
)
WHERE day IS NOT NULL
GROUP BY service_id
