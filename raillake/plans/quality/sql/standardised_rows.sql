-- Every raw row, trimmed and parsed, with the lowest row_id that has its trip id.
WITH trimmed AS (
    SELECT
        row_id,
        file_name,
        exported_at,
        regexp_replace(
            COLUMNS(* EXCLUDE (row_id, file_name, exported_at)),
            '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'
        )
    FROM raw_rows
),
clocks AS (
    SELECT
        row_id,
        CASE
            WHEN regexp_matches(COLUMNS('_time$'), '^ *[+-]?\d+ *: *[+-]?\d+ *(:|$)')
                AND TRY_CAST(split_part(COLUMNS('_time$'), ':', 2) AS BIGINT) BETWEEN 0 AND 59
            THEN printf(
                '%02d:%02d',
                (TRY_CAST(split_part(COLUMNS('_time$'), ':', 1) AS BIGINT) % 24 + 24) % 24,
                TRY_CAST(split_part(COLUMNS('_time$'), ':', 2) AS BIGINT)
            )
        END
    FROM trimmed
),
measures AS (
    SELECT
        row_id,
        CASE
            WHEN regexp_full_match(COLUMNS('_km|_h$|gco2e|_week'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(TRY_CAST(COLUMNS('_km|_h$|gco2e|_week') AS DOUBLE))
            THEN TRY_CAST(COLUMNS('_km|_h$|gco2e|_week') AS DOUBLE)
        END
    FROM trimmed
),
parsed AS (
    SELECT
        row_id, file_name, exported_at, trip_id, agency_name, route_name, train_type,
        CASE lower(service_type) WHEN 'jour' THEN 'Jour' WHEN 'nuit' THEN 'Nuit' END AS service_type,
        origin_stop_name, upper(origin_country) AS origin_country,
        destination_stop_name, upper(destination_country) AS destination_country,
        clocks.* EXCLUDE (row_id),
        measures.* EXCLUDE (row_id),
        source_dataset,
        CASE WHEN lower(traction) IN ('electrique', 'diesel', 'mixte') THEN lower(traction) END AS traction
    FROM trimmed JOIN clocks USING (row_id) JOIN measures USING (row_id)
)
SELECT
    *,
    min(row_id) OVER (PARTITION BY trip_id) AS first_row_id,
    concat_ws(
        ',',
        if(trip_id IS NULL, 'trip_id', NULL),
        if(origin_stop_name IS NULL, 'origin_stop_name', NULL),
        if(origin_country IS NULL, 'origin_country', NULL),
        if(destination_stop_name IS NULL, 'destination_stop_name', NULL),
        if(destination_country IS NULL, 'destination_country', NULL),
        if(departure_time IS NULL, 'departure_time', NULL),
        if(arrival_time IS NULL, 'arrival_time', NULL),
        if(service_type IS NULL, 'service_type', NULL)
    ) AS missing_columns,
    (origin_stop_name IS NULL)::INT + (destination_stop_name IS NULL)::INT
        + (departure_time IS NULL)::INT + (arrival_time IS NULL)::INT
        + (distance_km IS NULL)::INT + (total_emission_gco2e IS NULL)::INT AS missing_cells
FROM parsed
