-- Data sources in order of first appearance, as loaded on 2026-06-02.
SELECT
    row_number() OVER (ORDER BY min(row_id)) AS id_source,
    source_dataset AS nom_source,
    DATE '2026-06-02' AS date_extraction
FROM loadable_trips
GROUP BY source_dataset
