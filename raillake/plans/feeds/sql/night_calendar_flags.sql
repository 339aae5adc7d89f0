-- Calendar records with uniform types.
WITH calendars AS (
    SELECT
        record_key AS service_id,
        [
            (flag ->> '$')::DOUBLE
            FOR flag IN json_extract(
                record_json,
                ['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday']
            )
            IF regexp_full_match(flag::VARCHAR, '-?\d[\d.eE+-]*|"\d+(\.\d+)?"')
        ] AS flags,
        record_json ->> 'start_date' AS start_date,
        record_json ->> 'end_date' AS end_date
    FROM night_records
    WHERE file_name = 'calendar.json'
)
SELECT
    service_id,
    len(flags)::INT AS usable_flags,
    list_sum(flags) AS days_per_week,
    try_strptime(
        regexp_extract(COLUMNS('_date$'), '^\d{8}$|^\d{4}-\d\d-\d\d'), ['%Y%m%d', '%Y-%m-%d']
    )::DATE,
    frequency_per_week AS text_frequency
FROM calendars JOIN running_day_frequencies USING (service_id)
