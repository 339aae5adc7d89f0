-- Runs of ticks at which at least half of the requests fail.
WITH failing AS (
    SELECT tick, panel_value AS ratio, epoch(tick) / 10 - row_number() OVER (ORDER BY tick) AS run
    FROM monitoring_board
    WHERE panel = 'error_ratio' AND panel_value >= 0.5
)
SELECT
    min(tick) AS first_tick,
    max(tick) AS last_tick,
    count(DISTINCT tick) AS nb_ticks,
    max(ratio) AS peak_ratio,
    avg(panel_value) AS up_share
FROM failing LEFT JOIN (SELECT * FROM monitoring_board WHERE panel = 'up') USING (tick)
GROUP BY run
