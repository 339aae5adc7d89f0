"""Metrics computed from the API access log, which may contain duplicate entries for a request."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raillake.functions.buckets import quantile_in_bucket, meets_percent_threshold
from raillake.functions.clock import ceil_to_tick, floor_to_tick, tick_to_timestamp
from raillake.functions.numbers import floor_div, is_finite
from raillake.operators.sequences import running_total, sliding_sums
from raillake.plans.monitoring.availability import SCRAPE_SECONDS
from raillake.plans.monitoring.counters import NO_LABEL, label
from raillake.plans.monitoring.panels import (
    FIVE_MINUTES,
    LATENCY_PERCENTILE,
    ONE_MINUTE,
    TICK_SECONDS,
)

# Upper bounds of the latency buckets, in seconds.
LATENCY_BOUNDS = (0.1, 0.5, 1.0, 2.5, 5.0)
LATENCY_QUANTILES = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}
SECONDS_PER_HOUR = 3600
METRIC_INPUTS = ("request_id", "ts", "handler", "status", "duration_s")


def status_class() -> Column:
    """Return the HTTP status class (``2xx``, ``5xx``, etc.), or ``none`` for a missing or invalid status."""
    class_label = F.concat(
        F.substring(F.col("status").cast("string"), 1, 1), F.lit("xx")
    )
    return (
        F.when(F.col("status").between(100, 599), class_label)
        .otherwise(NO_LABEL)
        .alias("status_class")
    )


def _filter_valid_durations(requests: DataFrame) -> DataFrame:
    return requests.filter((F.col("duration_s") >= 0) & is_finite(F.col("duration_s")))


def request_counters(
    log_df: DataFrame, tick_seconds: int = SCRAPE_SECONDS
) -> DataFrame:
    """Reconstruct the servers' cumulative request counters, with a row for each tick where a counter increases."""
    series_key = ["instance", "handler", "status_class"]
    tick = ceil_to_tick(F.col("ts"), tick_seconds).alias("tick")
    increments_df = log_df.groupBy(
        "instance", label("handler"), status_class(), tick
    ).agg(F.count_distinct("request_id").alias("added"))
    hour = floor_div(F.col("tick") * tick_seconds, SECONDS_PER_HOUR)
    totals_df = running_total(
        increments_df, series_key, "tick", hour, "added", "requests_total"
    )
    return totals_df.withColumn("tick", tick_to_timestamp(F.col("tick"), tick_seconds))


def compute_hourly_latency(log_df: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate median and tail latency per UTC hour and handler, with relative rank error at most ``1 / accuracy``."""
    hour = tick_to_timestamp(
        floor_to_tick(F.col("ts"), SECONDS_PER_HOUR), SECONDS_PER_HOUR
    )
    quantiles = F.percentile_approx(
        "duration_s", list(LATENCY_QUANTILES.values()), accuracy
    )
    return (
        _filter_valid_durations(log_df)
        .select("request_id", hour.alias("hour_start"), label("handler"), "duration_s")
        .distinct()
        .groupBy("hour_start", "handler")
        .agg(
            F.count("*").alias("requests"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
        )
    )


@dataclass(frozen=True)
class WindowMetric:
    """A sliding-window metric derived from sums, so it can also be updated incrementally.

    ``amounts`` selects each request's ``ts``, its ``labels`` and the measures to sum. ``finish``
    computes the metric from the sums per ``window_start`` and labels.
    """

    name: str
    ticks: int
    labels: tuple[str, ...]
    amounts: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]

    @property
    def key(self) -> list[str]:
        """The key columns of both the window sums and the final result."""
        return ["window_start", *self.labels]

    def sums(self, requests: DataFrame) -> DataFrame:
        """Sum the measures over each sliding window. ``requests`` must already be deduplicated."""
        measures_df = self.amounts(requests)
        measures = {
            name: F.col(name)
            for name in measures_df.columns
            if name not in ("ts", *self.labels)
        }
        first_window = floor_to_tick(F.col("ts"), TICK_SECONDS) - (self.ticks - 1)
        return sliding_sums(
            measures_df, self.labels, first_window, self.ticks, measures
        ).select(
            tick_to_timestamp(F.col("tick"), TICK_SECONDS).alias("window_start"),
            *self.labels,
            *measures,
        )

    def over(self, log_df: DataFrame) -> DataFrame:
        """Deduplicate a stored access log and compute the metric in a single batch."""
        return self.finish(self.sums(log_df.select(*METRIC_INPUTS).distinct()))


def _select_with_request_count(requests: DataFrame, *columns: Column) -> DataFrame:
    return requests.select("ts", F.lit(1).alias("requests"), *columns)


def _build_bucket_flags(requests: DataFrame) -> DataFrame:
    flags = (
        (F.col("duration_s") <= bound).cast("int").alias(f"bucket_{index}")
        for index, bound in enumerate(LATENCY_BOUNDS)
    )
    return _select_with_request_count(
        _filter_valid_durations(requests), label("handler"), *flags
    )


def _compute_p95(sums: DataFrame) -> DataFrame:
    total = F.col("requests")
    null_double = F.lit(None).cast("double")
    buckets = [
        (F.lit(bound), F.col(f"bucket_{index}"))
        for index, bound in enumerate(LATENCY_BOUNDS)
    ]
    candidates = (
        F.when(
            meets_percent_threshold(count, total, LATENCY_PERCENTILE),
            quantile_in_bucket(LATENCY_PERCENTILE, total, bound, count, *lower_bucket),
        )
        for lower_bucket, (bound, count) in zip(
            [(null_double, null_double), *buckets], [*buckets, (F.lit(math.inf), total)]
        )
    )
    return sums.select(
        "window_start", "handler", total, F.coalesce(*candidates).alias("p95_s")
    )


def _build_error_flags(requests: DataFrame) -> DataFrame:
    return _select_with_request_count(
        requests, F.expr("if(status between 500 and 599, 1, 0) as errors")
    )


def _compute_status_shares(sums: DataFrame) -> DataFrame:
    # Each window partition has at most six rows, one per status class.
    total_requests = F.sum("requests").over(Window.partitionBy("window_start"))
    return sums.withColumn("share_pct", 100 * F.col("requests") / total_requests)


REQUEST_RATE = WindowMetric(
    "request_rate",
    ONE_MINUTE,
    ("handler",),
    lambda requests: _select_with_request_count(requests, label("handler")),
    lambda sums: sums.withColumn(
        "per_second", F.col("requests") / (ONE_MINUTE * TICK_SECONDS)
    ),
)
ERROR_RATIO = WindowMetric(
    "error_ratio",
    FIVE_MINUTES,
    (),
    _build_error_flags,
    lambda sums: sums.withColumn("error_ratio", F.col("errors") / F.col("requests")),
)
LATENCY_P95 = WindowMetric(
    "latency_p95", FIVE_MINUTES, ("handler",), _build_bucket_flags, _compute_p95
)
STATUS_VOLUME = WindowMetric(
    "status_volume",
    FIVE_MINUTES,
    ("status_class",),
    lambda requests: _select_with_request_count(requests, status_class()),
    _compute_status_shares,
)
