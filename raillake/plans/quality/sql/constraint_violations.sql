-- Each warehouse rule that a cleaned trip breaks, checked on values as they would be stored.
WITH rounded AS (
    SELECT
        * EXCLUDE (distance_km, duration_h, emission_gco2e_pkm, total_emission_gco2e),
        if(
            abs(COLUMNS('_km|_h$|gco2e')) < 1e12,
            TRY_CAST(COLUMNS('_km|_h$|gco2e')::VARCHAR AS DECIMAL(18, 2))::DOUBLE,
            COLUMNS('_km|_h$|gco2e')
        )
    FROM trips_clean
),
checked AS (
    SELECT row_id, trip_id, unnest([
        ('not_null', 'agency_name', agency_name IS NULL),
        ('not_null', 'route_name', route_name IS NULL),
        ('not_null', 'train_type', train_type IS NULL),
        ('not_null', 'source_dataset', source_dataset IS NULL),
        ('length', 'trip_id', length(trip_id) > 150),
        ('length', 'route_name', length(route_name) > 150),
        ('length', 'origin_stop_name', length(origin_stop_name) > 150),
        ('length', 'destination_stop_name', length(destination_stop_name) > 150),
        ('length', 'agency_name', length(agency_name) > 100),
        ('length', 'source_dataset', length(source_dataset) > 100),
        ('length', 'train_type', length(train_type) > 60),
        ('length', 'origin_country', length(origin_country) <> 2),
        ('length', 'destination_country', length(destination_country) <> 2),
        ('range', 'frequency_per_week', frequency_per_week < -0.5 OR frequency_per_week >= 7.5),
        ('range', 'distance_km', distance_km < 0 OR distance_km >= 1e6),
        ('range', 'duration_h', duration_h < 0 OR duration_h >= 1e3),
        ('range', 'emission_gco2e_pkm', abs(emission_gco2e_pkm) >= 1e4),
        ('range', 'total_emission_gco2e', abs(total_emission_gco2e) >= 1e8),
        (
            'same_station',
            'destination_stop_name',
            origin_stop_name = destination_stop_name AND origin_country = destination_country
        )
    ]) AS finding
    FROM rounded
)
SELECT row_id, trip_id, finding[1] AS rule, finding[2] AS column_name
FROM checked
WHERE finding[3]
