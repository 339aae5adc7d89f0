-- The weekly frequency in each description of running days, of trips or of the calendar.
WITH texts AS (
    SELECT
        service_id,
        lower(service_id) AS words,
        ['mon', 'tue', 'wed', 'thu', 'fri', 'sat', 'sun'] AS days,
        if(contains(words, 'except'), words[instr(words, 'except') + 6:], '') AS exceptions,
        regexp_extract(words, '(\d+)\s*-\s*(\d+)\s*times per week', ['low', 'high']) AS times
    FROM (
        SELECT service_id FROM night_trip_records
        UNION
        SELECT record_key FROM night_records WHERE file_name = 'calendar.json'
    )
)
SELECT
    service_id,
    CASE
        WHEN contains(words, 'daily') THEN greatest(7 - len([d FOR d IN days IF contains(exceptions, d)]), 1)
        WHEN contains(words, 'every 2nd day') THEN 3.5
        WHEN times.low <> '' THEN (TRY_CAST(times.low AS DOUBLE) + TRY_CAST(times.high AS DOUBLE)) / 2
        ELSE nullif(len([d FOR d IN days IF contains(words, d)]), 0)
    END AS frequency_per_week
FROM texts
