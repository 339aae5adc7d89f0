"""Entry points for monitoring the API from stored telemetry.

``data_dir`` holds the ``metric_samples`` and ``api_requests`` tables. Jobs that persist results write to the
store at ``output``, which defaults to a new scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raillake.plans.monitoring import access_log, availability, counters, panels
from raillake.sources.store import Store
from raillake.sources.tables import read_table


def monitoring_board(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write availability, request rate, error ratio, p95 latency and volume by status to ``panels``."""
    return Store(spark, output).replace(
        "panels", panels.build_dashboard(read_table(spark, data_dir, "metric_samples"))
    )


def counter_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative counters to deltas between samples, accounting for counter resets."""
    return counters.compute_counter_deltas(
        counters.counter_samples(read_table(spark, data_dir, "metric_samples"))
    )


def counter_increase_extrapolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-minute request volume by status for each minute, extrapolated to the window boundaries."""
    samples_df = counters.counter_samples(
        read_table(spark, data_dir, "metric_samples"), counters.REQUESTS_METRIC
    )
    return counters.extrapolated_increase(samples_df)


def bucket_latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each handler's five-minute p95 latency from scraped histogram buckets."""
    return panels.latency_p95(read_table(spark, data_dir, "metric_samples"))


def target_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled availability timeline for each server at five-second resolution."""
    return availability.build_availability_timeline(
        read_table(spark, data_dir, "metric_samples")
    )


def target_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each server outage with its recovery time."""
    return availability.find_outages(read_table(spark, data_dir, "metric_samples"))


def error_incidents(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find periods with a high 5xx error ratio and show whether the servers still reported being up."""
    return panels.error_incidents(
        read_table(spark, data_dir, "metric_samples"), threshold
    )


def request_counters_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild cumulative request counters from the access log and write them to ``request_counters``."""
    counters_df = access_log.request_counters(
        read_table(spark, data_dir, "api_requests")
    )
    return Store(spark, output).replace("request_counters", counters_df)


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per handler and hour from logged durations."""
    return access_log.compute_hourly_latency(
        read_table(spark, data_dir, "api_requests")
    )
