-- Five-minute request volume per status, stretched to the edges of each minute's window.
WITH placed AS (
    SELECT
        *,
        epoch_us(scraped_at) AS micros,
        (micros // 60000000 + ahead) * 60000000 AS tick
    FROM counter_samples, range(6) AS minutes(ahead)
    WHERE metric = 'http_requests_total' AND micros BETWEEN tick - 300000000 AND tick
),
windows AS (
    SELECT
        tick,
        status,
        sum(if(sample_value < previous, sample_value, sample_value - previous)) AS raw,
        (max(micros) - min(micros)) / 1e6 AS span,
        span / (count(*) - 1) AS gap,
        (min(micros) - tick + 300000000) / 1e6 AS before_first,
        (tick - max(micros)) / 1e6 AS after_last,
        arg_min(sample_value, micros) AS first_value
    FROM (
        SELECT
            *,
            lag(sample_value) OVER (PARTITION BY tick, instance, handler, status, le ORDER BY micros)
                AS previous
        FROM placed
    )
    GROUP BY tick, instance, handler, status, le
    HAVING count(*) >= 2
)
SELECT
    to_timestamp(tick // 1000000) AS tick,
    status,
    sum(raw / span * (
        span
        + least(
            if(before_first >= 1.1 * gap, gap / 2, before_first),
            if(raw > 0 AND first_value >= 0, span * first_value / raw, NULL)
        )
        + if(after_last >= 1.1 * gap, gap / 2, after_last)
    )) AS increase,
    count(*) AS nb_series
FROM windows
GROUP BY ALL
