-- Equal-width histograms of target, distance and duration.
WITH numbers AS (
    SELECT column_name AS variable, round(TRY_CAST(text AS DOUBLE) * 100)::BIGINT AS cents
    FROM dataset_cells
    WHERE column_name IN ('frequence_semaine', 'distance_km', 'duree_h')
),
spans AS (
    SELECT
        variable,
        if(variable = 'frequence_semaine', 8, 40) AS bins,
        min(cents) - if(min(cents) = max(cents), 50, 0) AS low,
        if(min(cents) = max(cents), 100, max(cents) - min(cents)) AS width
    FROM numbers
    GROUP BY variable
)
SELECT
    variable,
    bin,
    (low + bin * width / bins) / 100 AS bin_low,
    (low + (bin + 1) * width / bins) / 100 AS bin_high,
    count(*) FILTER (
        (cents - low) * bins >= bin * width
        AND ((cents - low) * bins < (bin + 1) * width OR bin = bins - 1)
    ) AS nb_dessertes
FROM (SELECT *, unnest(range(bins))::INT AS bin FROM spans) JOIN numbers USING (variable)
GROUP BY ALL
