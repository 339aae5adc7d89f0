-- The current record of each key of the night-train feed.
WITH issued AS (
    SELECT file_name, entry.key AS record_key, doc_id, entry.id AS place, entry.value AS record
    FROM night_files, json_each(if(json_valid(body), body, '[]')) AS entry
    WHERE regexp_matches(body, '^\s*\{') AND entry.type = 'OBJECT'
)
SELECT
    file_name,
    record_key,
    max(doc_id) AS doc_id,
    count(DISTINCT doc_id) AS versions,
    len(json_keys(arg_max(record, (doc_id, place))))::INT AS field_count,
    arg_max(record, (doc_id, place))::VARCHAR AS record_json
FROM issued
GROUP BY file_name, record_key
