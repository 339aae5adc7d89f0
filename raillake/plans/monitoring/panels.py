"""Monitoring dashboard panels, evaluated every ten seconds from scraped samples.

Each panel's window ends at its tick and is start-exclusive and end-inclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raillake.functions.buckets import quantile_in_bucket, meets_percent_threshold
from raillake.functions.clock import ceil_to_tick, tick_to_timestamp
from raillake.functions.numbers import floor_div, is_finite, parse_number
from raillake.operators.joins import union_all
from raillake.operators.sequences import running_total, sliding_sums, with_previous
from raillake.plans.monitoring import counters
from raillake.plans.monitoring.counters import (
    LATENCY_BUCKETS_METRIC,
    REQUESTS_METRIC,
    UP_METRIC,
)
from raillake.runtime import materialize

TICK_SECONDS = 10
ONE_MINUTE, FIVE_MINUTES = 6, 30
LATENCY_PERCENTILE = 95
_TICKS_PER_HOUR = 360


def _tick_index() -> Column:
    return ceil_to_tick(F.col("scraped_at"), TICK_SECONDS).alias("tick")


def _hour_index() -> Column:
    return floor_div(F.col("tick"), _TICKS_PER_HOUR)


def _with_tick_timestamp(df: DataFrame) -> DataFrame:
    return df.withColumn("tick", tick_to_timestamp(F.col("tick"), TICK_SECONDS))


def _sum_deltas_per_tick(scrapes: DataFrame, *metrics: str) -> DataFrame:
    """Sum counter deltas across instances per tick. Output size scales with the time range, not the instance count."""
    samples_df = counters.counter_samples(
        scrapes.filter(F.col("metric").isin(*metrics))
    )
    return (
        counters.compute_counter_deltas(samples_df)
        .groupBy(*counters.SERIES_KEY[1:], _tick_index())
        .agg(F.sum("step").alias("step"))
    )


def _sum_over_windows(
    deltas_df: DataFrame, keys: list[str], ticks_per_window: int, **measures: Column
) -> DataFrame:
    return sliding_sums(deltas_df, keys, F.col("tick"), ticks_per_window, measures)


def _compute_error_ratio(request_deltas_df: DataFrame) -> DataFrame:
    errors = F.when(F.col("status").like("5__"), F.col("step")).otherwise(0.0)
    sums_df = _sum_over_windows(
        request_deltas_df, [], FIVE_MINUTES, errors=errors, requests=F.col("step")
    )
    return sums_df.select(
        "tick", (F.col("errors") / F.greatest("requests", F.lit(1e-9))).alias("ratio")
    )


def _compute_latency_percentile(bucket_deltas_df: DataFrame) -> DataFrame:
    """Interpolate p95 latency per tick and handler. Each window partition holds one row per bucket bound."""
    bound = F.when(F.col("le") == "+Inf", math.inf).otherwise(parse_number(F.col("le")))
    valid_buckets_df = bucket_deltas_df.withColumn("bound", bound).filter(
        "bound is not null"
    )
    histogram_window = Window.partitionBy("tick", "handler")
    ordered_window = histogram_window.orderBy("bound")
    total_requests = F.max(F.when(F.col("bound") == math.inf, F.col("count"))).over(
        histogram_window
    )
    quantile = quantile_in_bucket(
        LATENCY_PERCENTILE,
        F.col("requests"),
        F.col("bound"),
        F.col("count"),
        F.col("lower_bound"),
        F.col("lower_count"),
    )
    return (
        _sum_over_windows(
            valid_buckets_df, ["handler", "bound"], FIVE_MINUTES, count=F.col("step")
        )
        .withColumns(
            {
                "requests": total_requests,
                "lower_bound": F.lag("bound").over(ordered_window),
                "lower_count": F.lag("count").over(ordered_window),
            }
        )
        .filter(
            (F.col("requests") > 0)
            & meets_percent_threshold(
                F.col("count"), F.col("requests"), LATENCY_PERCENTILE
            )
        )
        .groupBy("tick", "handler")
        .agg(
            F.max("requests").alias("requests"),
            F.min_by(quantile, "bound").alias("p95_s"),
        )
    )


def _build_up_intervals(scrapes: DataFrame) -> DataFrame:
    """Return each ``value`` of the ``up`` metric per instance, with its validity interval ``tick`` to ``last_tick``.

    A value is forward-filled until the next tick with a sample, or until it goes stale after five minutes.
    """
    latest_df = (
        scrapes.filter(
            (F.col("metric") == UP_METRIC) & is_finite(F.col("sample_value"))
        )
        .groupBy("instance", _tick_index())
        .agg(
            F.max(F.struct("scraped_at", "sample_value"))["sample_value"].alias("value")
        )
    )
    expiry_tick = F.least("previous.tick", F.col("tick") + FIVE_MINUTES)
    with_next_tick_df = with_previous(
        latest_df, ["instance"], F.desc("tick"), _hour_index(), ["tick"]
    )
    return with_next_tick_df.select(
        "instance", "value", "tick", (expiry_tick - 1).alias("last_tick")
    )


def _explode_ticks(intervals_df: DataFrame) -> DataFrame:
    return intervals_df.withColumn("tick", F.explode(F.sequence("tick", "last_tick")))


def latency_p95(scrapes: DataFrame) -> DataFrame:
    """Compute p95 latency per handler over five-minute windows from histogram buckets."""
    return _with_tick_timestamp(
        _compute_latency_percentile(
            _sum_deltas_per_tick(scrapes, LATENCY_BUCKETS_METRIC)
        )
    )


def build_dashboard(scrapes: DataFrame) -> DataFrame:
    """Return all five panels in long format, with columns ``panel``, ``tick``, ``label`` and ``panel_value``."""
    deltas_df = materialize(
        _sum_deltas_per_tick(scrapes, REQUESTS_METRIC, LATENCY_BUCKETS_METRIC)
    )
    request_deltas_df = deltas_df.filter(F.col("metric") == REQUESTS_METRIC)
    delta = F.col("step")
    panels = {
        "up": (_explode_ticks(_build_up_intervals(scrapes)), "instance", "value"),
        "request_rate": (
            _sum_over_windows(request_deltas_df, ["handler"], ONE_MINUTE, total=delta),
            "handler",
            "total / 60",
        ),
        "status_increase": (
            _sum_over_windows(request_deltas_df, ["status"], FIVE_MINUTES, total=delta),
            "status",
            "total",
        ),
        "error_ratio": (_compute_error_ratio(request_deltas_df), "'all'", "ratio"),
        "latency_p95": (
            _compute_latency_percentile(
                deltas_df.filter(F.col("metric") == LATENCY_BUCKETS_METRIC)
            ),
            "handler",
            "p95_s",
        ),
    }
    return _with_tick_timestamp(
        union_all(
            panel_df.selectExpr(
                f"'{panel}' as panel",
                "tick",
                f"{label_sql} as label",
                f"{value_sql} as panel_value",
            )
            for panel, (panel_df, label_sql, value_sql) in panels.items()
        )
    )


def error_incidents(scrapes: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find runs of consecutive ticks where the error ratio is at least ``threshold``.

    ``up_share`` near 1 means that the servers responded to scrapes while failing requests, which
    suggests a failing dependency, such as the database.
    """
    ratios_df = _compute_error_ratio(_sum_deltas_per_tick(scrapes, REQUESTS_METRIC))
    failing_ticks_df = materialize(
        ratios_df.filter(F.col("ratio") >= threshold).withColumn("one", F.lit(1))
    )
    # Ticks form a single series, but the global step of the running total processes only one row per hour.
    cumulative_df = running_total(
        failing_ticks_df, [], "tick", _hour_index(), "one", "failing_so_far"
    )
    intervals_df = (
        _build_up_intervals(scrapes)
        .groupBy("tick", "last_tick")
        .agg(F.sum("value").alias("up"), F.count("*").alias("shown"))
    )
    health_df = (
        _explode_ticks(intervals_df)
        .groupBy("tick")
        .agg(F.sum("up").alias("up"), F.sum("shown").alias("shown"))
    )
    return (
        cumulative_df.join(health_df, "tick", "left")
        # Gaps and islands: the tick minus the running count is constant across consecutive ticks.
        .groupBy((F.col("tick") - F.col("failing_so_far")).alias("run"))
        .agg(
            tick_to_timestamp(F.min("tick"), TICK_SECONDS).alias("first_tick"),
            tick_to_timestamp(F.max("tick"), TICK_SECONDS).alias("last_tick"),
            F.count("*").alias("nb_ticks"),
            F.max("ratio").alias("peak_ratio"),
            (F.sum("up") / F.sum("shown")).alias("up_share"),
        )
        .drop("run")
    )
