"""Deltas and windowed increases of scraped counters, accounting for resets caused by server restarts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raillake.functions.clock import (
    seconds_between,
    ceil_to_tick,
    floor_to_tick,
    tick_to_timestamp,
)
from raillake.functions.numbers import is_finite
from raillake.operators.sequences import with_previous

# Metrics exposed by the API servers.
UP_METRIC = "up"
REQUESTS_METRIC = "http_requests_total"
LATENCY_BUCKETS_METRIC = "http_request_duration_seconds_bucket"

NO_LABEL = "none"
SERIES_KEY = ("instance", "metric", "handler", "status", "le")
# Partition each series into time blocks of this length so that a skewed series is spread across tasks.
BLOCK_SECONDS = 300


def label(name: str) -> Column:
    """Return the label column with nulls replaced by ``none``."""
    return F.coalesce(name, F.lit(NO_LABEL)).alias(name)


def time_block() -> Column:
    """Return the index of the time block containing the sample."""
    return floor_to_tick(F.col("scraped_at"), BLOCK_SECONDS)


def counter_samples(scrapes: DataFrame, metric: str | None = None) -> DataFrame:
    """Return finite samples of ``metric`` (default: all counters), deduplicated per series and timestamp."""
    metric_filter = (
        F.col("metric") != UP_METRIC if metric is None else F.col("metric") == metric
    )
    return (
        scrapes.filter(metric_filter & is_finite(F.col("sample_value")))
        .groupBy("instance", "metric", *map(label, SERIES_KEY[2:]), "scraped_at")
        .agg(F.max("sample_value").alias("sample_value"))
    )


def counter_increase(previous: Column, current: Column) -> Column:
    """Return the increase between two counter values, treating a decrease as a reset to zero."""
    return F.when(current < previous, current).otherwise(current - previous)


def _with_deltas(samples_df: DataFrame) -> DataFrame:
    lagged_df = with_previous(
        samples_df,
        SERIES_KEY,
        "scraped_at",
        time_block(),
        ["scraped_at", "sample_value"],
    )
    return lagged_df.withColumn(
        "step", counter_increase(F.col("previous.sample_value"), F.col("sample_value"))
    )


def compute_counter_deltas(samples_df: DataFrame) -> DataFrame:
    """Compute the increase between consecutive samples. The first sample of each series produces no row."""
    return (
        _with_deltas(samples_df)
        .filter("previous is not null")
        .select(
            *SERIES_KEY,
            "scraped_at",
            "step",
            (F.col("sample_value") < F.col("previous.sample_value")).alias("is_reset"),
            seconds_between(F.col("previous.scraped_at"), F.col("scraped_at")).alias(
                "gap_s"
            ),
        )
    )


def extrapolated_increase(
    samples_df: DataFrame, tick_seconds: int = 60, ticks_per_window: int = 5
) -> DataFrame:
    """Compute the increase per status over the window ending at each tick, extrapolated to its boundaries.

    Samples rarely fall on the boundaries, so the increase between a series' first and last sample in the
    window is scaled up. A series that starts or ends inside the window is extrapolated by only half
    a scrape interval. Backward extrapolation never goes past the point where the counter would be zero.
    """
    last_tick = floor_to_tick(F.col("scraped_at"), tick_seconds) + ticks_per_window
    # Pre-aggregate into panes: samples that share the same windows and whose deltas also share the same windows.
    panes_df = (
        _with_deltas(samples_df)
        .groupBy(
            *SERIES_KEY,
            ceil_to_tick(F.col("scraped_at"), tick_seconds).alias("first_tick"),
            last_tick.alias("last_tick"),
            (
                floor_to_tick(F.col("previous.scraped_at"), tick_seconds)
                + ticks_per_window
            ).alias("step_until"),
        )
        .agg(
            F.count("*").alias("samples"),
            F.sum("step").alias("raw"),
            F.min("scraped_at").alias("first_at"),
            F.max("scraped_at").alias("last_at"),
            F.min_by("sample_value", "scraped_at").alias("first_value"),
        )
    )
    windows_df = (
        panes_df.withColumn("tick", F.explode(F.sequence("first_tick", "last_tick")))
        .groupBy(*SERIES_KEY, "tick")
        .agg(
            F.sum("samples").alias("samples"),
            F.zeroifnull(
                F.sum(F.when(F.col("tick") <= F.col("step_until"), F.col("raw")))
            ).alias("raw"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.min_by("first_value", "first_at").alias("first_value"),
        )
        .filter("samples >= 2")
    )
    raw_increase = F.col("raw")
    first_value = F.col("first_value")
    sampled_seconds = seconds_between(F.col("first_at"), F.col("last_at"))
    avg_interval = sampled_seconds / (F.col("samples") - 1)

    def compute_margin(start: Column, end: Column) -> Column:
        gap_seconds = seconds_between(start, end)
        return F.when(gap_seconds >= 1.1 * avg_interval, avg_interval / 2).otherwise(
            gap_seconds
        )

    window_end = tick_to_timestamp(F.col("tick"), tick_seconds)
    seconds_since_zero = F.when(
        (raw_increase > 0) & (first_value >= 0),
        sampled_seconds * first_value / raw_increase,
    )
    start_margin = F.least(
        compute_margin(
            tick_to_timestamp(F.col("tick") - ticks_per_window, tick_seconds),
            F.col("first_at"),
        ),
        seconds_since_zero,
    )
    extrapolated = (
        raw_increase
        * (
            sampled_seconds
            + start_margin
            + compute_margin(F.col("last_at"), window_end)
        )
        / sampled_seconds
    )
    return (
        windows_df.select(
            window_end.alias("tick"), "status", extrapolated.alias("increase")
        )
        .groupBy("tick", "status")
        .agg(F.sum("increase").alias("increase"), F.count("*").alias("nb_series"))
    )
