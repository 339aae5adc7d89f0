"""Entry points for cleaning operators' exports and reporting on their quality.

``data_dir`` holds the ``trip_exports`` table, or is a directory of CSV exports. Jobs that persist results
write to the store at ``output``, which defaults to a new scratch directory.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raillake.plans.quality import cleaning, corrections, history, rules
from raillake.runtime import materialize, repartition_small_scan
from raillake.sources.exports import read_exports
from raillake.sources.store import Store
from raillake.sources.tables import TRIP_COLUMNS, has_table, read_table


def trips_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned trips to ``trips_clean`` and the run's metrics to ``quality``."""
    standardised = cleaning.standardise(read_exports(spark, data_dir)).select(
        "row_id", *TRIP_COLUMNS
    )
    flagged = materialize(cleaning.flag_rejected_rows(standardised))
    cleaned = flagged.filter("reason is null").select(standardised.columns)
    with Store(spark, output).commit() as commit:
        tables = commit.replace_all(
            {
                "trips_clean": cleaned,
                "quality": cleaning.compute_quality_metrics(flagged),
            }
        )
    return tables["trips_clean"]


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows read, rows kept, duplicates, missing values and retention rate for a cleaning run."""
    return cleaning.compute_quality_metrics(
        cleaning.flag_rejected_rows(cleaning.standardise(read_exports(spark, data_dir)))
    )


def quality_log_append(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Append this run's metrics to the stored history and return the full history.

    A new store is seeded from the ``quality_log`` table, if it exists. ``run_at`` identifies the run
    and defaults to now; pass the scheduled time to make retries idempotent.
    """
    run_at = (run_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    store = Store(spark, output)
    if not store.has_run(run_at.isoformat()):
        with store.commit(run_at.isoformat()) as commit:
            has_source_log = has_table(spark, data_dir, "quality_log")
            if has_source_log and history.LOG_TABLE not in commit:
                commit.append(
                    history.LOG_TABLE, read_table(spark, data_dir, "quality_log")
                )
            history.log_run(commit, quality_report(spark, data_dir), run_at)
    rate_column = "taux_completude_pct"
    return store.read(history.LOG_TABLE).withColumn(
        rate_column, F.col(rate_column).cast("double")
    )


def latest_quality_runs(
    spark: SparkSession, location: str, runs: int = 20
) -> DataFrame:
    """List the latest runs from a published warehouse or a ``quality_log`` table."""
    snapshot = Store(spark, location).snapshot()
    if history.LOG_TABLE in snapshot:
        return history.latest_runs(snapshot.read(history.LOG_TABLE), runs)
    return history.latest_runs(read_table(spark, location, "quality_log"), runs)


def rejected_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine rejected rows with their raw values and return the rejection reasons."""
    rejected = Store(spark, output).replace(
        "rejected_rows", cleaning.rejected_rows(read_exports(spark, data_dir))
    )
    return rejected.select(
        "row_id", "file_name", "trip_id", "reason", "first_row_id", "missing_columns"
    )


def missing_values_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per file and column, distinguishing absent from unparseable values."""
    return cleaning.count_missing_values_by_file(read_exports(spark, data_dir))


def constraint_violations(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write warehouse rule violations and counts per rule, then raise on any violation if ``strict``."""
    with Store(spark, output).commit() as commit:
        violations = commit.replace(
            "violations", rules.find_violations(read_exports(spark, data_dir))
        )
        counts_by_rule = violations.groupBy("rule", "column_name").agg(
            F.count("*").alias("violations")
        )
        commit.replace("violations_per_rule", counts_by_rule)
    if strict and not violations.isEmpty():
        raise rules.RuleViolationError(
            f"Trips break warehouse rules; see {commit.folder('violations')}"
        )
    return violations


def service_corrections_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Upsert pending export files into ``corrected_trips`` and return that table.

    A later export of a trip replaces the earlier one, even if the files arrive out of order.
    """
    store = Store(spark, output)
    corrections.apply_pending_exports(
        store,
        repartition_small_scan(read_table(spark, data_dir, "trip_exports"), "row_id"),
        deliveries,
    )
    return store.read(corrections.TRIPS)
