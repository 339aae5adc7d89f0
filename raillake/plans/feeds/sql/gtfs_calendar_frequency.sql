-- Scheduled, added, removed and running days of each service, with every period spelled out day by day.
WITH periods AS (
    SELECT
        service_id,
        [monday, tuesday, wednesday, thursday, friday, saturday, sunday] AS flags,
        unnest(generate_series(try_strptime(start_date, '%Y%m%d'), try_strptime(end_date, '%Y%m%d'), INTERVAL 1 DAY)) AS day
    FROM gtfs_calendar
    WHERE regexp_full_match(start_date, '\d{8}') AND regexp_full_match(end_date, '\d{8}')
),
mentions AS (
    SELECT service_id, day, 0 AS kind FROM periods WHERE flags[isodow(day)] = 1
    UNION ALL
    SELECT service_id, try_strptime(service_date, '%Y%m%d'), exception_type
    FROM gtfs_calendar_dates
    WHERE exception_type IN (1, 2) AND regexp_full_match(service_date, '\d{8}')
),
days AS (
    SELECT service_id, day::DATE AS day, min(kind) = 0 AS scheduled, max(kind) < 2 AS running
    FROM mentions
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT
    service_id,
    count(*) FILTER (scheduled) AS scheduled_days,
    count(*) FILTER (running AND NOT scheduled) AS added_days,
    count(*) FILTER (scheduled AND NOT running) AS removed_days,
    count(*) FILTER (running) AS run_count,
    min(day) FILTER (running) AS first_date,
    max(day) FILTER (running) AS last_date,
    CASE WHEN run_count > 0 THEN greatest((last_date - first_date) / 7, 1) END AS span_weeks,
    least(round_even(7 * run_count / greatest(last_date - first_date, 7), 0), 7)::INT AS frequency_per_week
FROM (SELECT service_id FROM gtfs_calendar UNION SELECT service_id FROM gtfs_calendar_dates)
LEFT JOIN days USING (service_id)
GROUP BY service_id
