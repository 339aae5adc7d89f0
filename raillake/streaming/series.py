"""Incremental summaries of scraped time series whose samples may be duplicated or arrive arbitrarily late.

A late sample falls between two others and changes the adjacent deltas, so raw samples are retained. To avoid
reprocessing the full history, each series is also pre-aggregated by time block. A micro-batch recomputes the
affected blocks from their samples, then the affected series from their blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raillake.plans.monitoring import counters
from raillake.plans.monitoring.availability import up_samples
from raillake.sources.store import Commit, Store
from raillake.streaming.runner import process_stream

COUNTER_KEY = ("instance", "handler", "status")


@dataclass(frozen=True)
class SeriesSummary:
    """Defines how to extract ``samples`` from scrapes and aggregate them ``per_block``, then ``per_key``.

    The labels in ``series`` identify a time series. Those in ``key`` identify a result row.
    """

    name: str
    series: tuple[str, ...]
    key: tuple[str, ...]
    samples: Callable[[DataFrame], DataFrame]
    per_block: Callable[[DataFrame], DataFrame]
    per_key: Callable[[DataFrame], DataFrame]


def maintain_summary(
    scrapes: DataFrame, store: Store, summary: SeriesSummary, every: str | None = None
) -> DataFrame:
    """Incrementally upsert one row per summary key into the ``summary.name`` table and return that table."""
    process_stream(
        scrapes, store, summary.name, partial(_upsert_scrape_batch, summary), every
    )
    return store.read(summary.name)


def _upsert_scrape_batch(
    summary: SeriesSummary, commit: Commit, scrapes: DataFrame
) -> None:
    samples_table = f"{summary.name}_samples"
    blocks_table = f"{summary.name}_blocks"
    block_key = [*summary.series, "block"]
    has_history = samples_table in commit
    samples = commit.append(
        samples_table,
        summary.samples(scrapes).withColumn("block", counters.time_block()),
    )
    if has_history:
        # Literal bounds enable Parquet predicate pushdown, which skips files outside the time range.
        in_affected_range = F.col("block").between(
            *samples.agg(F.min("block"), F.max("block")).first()
        )
        samples = (
            commit.read(samples_table, matching=samples.select(block_key))
            .filter(in_affected_range)
            .groupBy(*block_key, "scraped_at")
            .agg(F.max("sample_value").alias("sample_value"))
        )
    blocks = commit.upsert(blocks_table, summary.per_block(samples), block_key)
    if has_history:
        blocks = commit.read(blocks_table, matching=blocks.select(*summary.key))
    commit.upsert(summary.name, summary.per_key(blocks), summary.key)


def _aggregate_status_by_block(samples: DataFrame) -> DataFrame:
    return samples.groupBy("instance", "block").agg(
        F.max("scraped_at").alias("last_scraped_at"),
        F.max_by("sample_value", "scraped_at").alias("is_up"),
        F.count("*").alias("scrapes"),
        F.sum("sample_value").alias("ups"),
        F.max(F.when(F.col("sample_value") == 0, F.col("scraped_at"))).alias(
            "last_down_at"
        ),
    )


def _aggregate_status_by_instance(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("instance").agg(
        F.max("last_scraped_at").alias("last_scraped_at"),
        F.max_by("is_up", "block").alias("is_up"),
        F.sum("scrapes").alias("scrapes"),
        (F.sum("ups") / F.sum("scrapes")).alias("availability"),
        F.max("last_down_at").alias("last_down_at"),
    )


def _sum_increases_and_resets(value_col: str) -> tuple[Column, Column]:
    """Return aggregate expressions for the total increase and reset count between ``previous`` and ``value_col``."""
    previous = F.col("previous")
    current = F.col(value_col)
    return F.zeroifnull(
        F.sum(counters.counter_increase(previous, current))
    ), F.count_if(current < previous)


def _aggregate_totals_by_block(samples: DataFrame) -> DataFrame:
    previous = F.lag("sample_value").over(
        Window.partitionBy(*counters.SERIES_KEY, "block").orderBy("scraped_at")
    )
    increase, resets = _sum_increases_and_resets("sample_value")
    return (
        samples.withColumn("previous", previous)
        .groupBy(*counters.SERIES_KEY, "block")
        .agg(
            F.count("*").alias("samples"),
            F.max("scraped_at").alias("last_scraped_at"),
            F.min_by("sample_value", "scraped_at").alias("first_value"),
            F.max_by("sample_value", "scraped_at").alias("last_value"),
            increase.alias("total_increase"),
            resets.alias("resets"),
        )
    )


def _aggregate_totals_by_counter(blocks: DataFrame) -> DataFrame:
    previous = F.lag("last_value").over(
        Window.partitionBy(*counters.SERIES_KEY).orderBy("block")
    )
    cross_block_increase, cross_block_resets = _sum_increases_and_resets("first_value")
    return (
        blocks.withColumn("previous", previous)
        .groupBy(*COUNTER_KEY)
        .agg(
            F.sum("samples").alias("samples"),
            F.max("last_scraped_at").alias("last_scraped_at"),
            (F.sum("total_increase") + cross_block_increase).alias("total_increase"),
            (F.sum("resets") + cross_block_resets).alias("resets"),
        )
    )


TARGET_STATUS = SeriesSummary(
    "target_status",
    ("instance",),
    ("instance",),
    up_samples,
    _aggregate_status_by_block,
    _aggregate_status_by_instance,
)
COUNTER_TOTALS = SeriesSummary(
    "counter_totals",
    counters.SERIES_KEY,
    COUNTER_KEY,
    partial(counters.counter_samples, metric=counters.REQUESTS_METRIC),
    _aggregate_totals_by_block,
    _aggregate_totals_by_counter,
)
