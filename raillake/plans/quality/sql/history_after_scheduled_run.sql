-- The run history once the run of 2026-06-02 03:00 UTC has been added.
SELECT * REPLACE (taux_completude_pct::DOUBLE AS taux_completude_pct) FROM quality_log
UNION ALL
SELECT (SELECT coalesce(max(id_log), 0) + 1 FROM quality_log), TIMESTAMPTZ '2026-06-02 03:00:00+00', *
FROM quality_report
