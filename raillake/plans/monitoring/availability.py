"""Availability and outages of scrape targets, derived from the ``up`` metric."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raillake.functions.clock import seconds_between, floor_to_tick, tick_to_timestamp
from raillake.functions.numbers import floor_div
from raillake.operators.sequences import running_total
from raillake.plans.monitoring.counters import UP_METRIC, time_block
from raillake.runtime import materialize

SCRAPE_SECONDS = 5
_SLOTS_PER_WORD = 64


def build_availability_timeline(
    scrapes: DataFrame, slot_seconds: int = SCRAPE_SECONDS
) -> DataFrame:
    """Return one row per time slot from each instance's first sample to its last. A missed scrape counts as down.

    Slots are packed into 64-bit bitmaps to reduce shuffle size and exploded into rows only at the end.
    """
    slot = floor_to_tick(F.col("scraped_at"), slot_seconds)
    slot_mask = F.expr(f"shiftleft(1L, int(pmod(slot, {_SLOTS_PER_WORD})))")
    bitmaps_df = materialize(
        scrapes.filter(F.col("metric") == UP_METRIC)
        .withColumn("slot", slot)
        .groupBy("instance", floor_div(F.col("slot"), _SLOTS_PER_WORD).alias("word"))
        .agg(
            F.bit_or(slot_mask).alias("scraped_bits"),
            F.bit_or(F.when(F.col("sample_value") == 1, slot_mask)).alias("up_bits"),
            F.min("slot").alias("first"),
            F.max("slot").alias("last"),
        )
    )
    spine_df = bitmaps_df.groupBy("instance").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.explode(F.sequence(F.min("word"), F.max("word"))).alias("word"),
    )
    word_start = F.col("word") * _SLOTS_PER_WORD
    slots = F.sequence(
        F.greatest("first", word_start),
        F.least("last", word_start + _SLOTS_PER_WORD - 1),
    )
    return (
        spine_df.join(
            bitmaps_df.drop("first", "last").hint("merge"), ["instance", "word"], "left"
        )
        .withColumn("slot", F.explode(slots))
        .select(
            "instance",
            tick_to_timestamp(F.col("slot"), slot_seconds).alias("slot_start"),
            (F.zeroifnull("scraped_bits").bitwiseAND(slot_mask) != 0).alias("scraped"),
            (F.zeroifnull("up_bits").bitwiseAND(slot_mask) != 0)
            .cast("int")
            .alias("is_up"),
        )
    )


def up_samples(scrapes: DataFrame) -> DataFrame:
    """Deduplicate ``up`` samples per instance and timestamp, ignoring values other than 0 and 1."""
    return (
        scrapes.filter(
            (F.col("metric") == UP_METRIC) & F.col("sample_value").isin(0.0, 1.0)
        )
        .groupBy("instance", "scraped_at")
        .agg(F.max("sample_value").cast("int").alias("sample_value"))
    )


def find_outages(scrapes: DataFrame) -> DataFrame:
    """Return one row per run of consecutive failed scrapes, with its recovery time, if any."""
    cumulative_df = running_total(
        up_samples(scrapes),
        ["instance"],
        "scraped_at",
        time_block(),
        "sample_value",
        "ups",
    )
    is_down = F.col("sample_value") == 0
    scraped_at = F.col("scraped_at")
    return (
        # Gaps and islands: an outage's failed scrapes and its recovery share the same count of prior successes.
        cumulative_df.groupBy(
            "instance", (F.col("ups") - F.col("sample_value")).alias("ups_before")
        )
        .agg(
            F.min(F.when(is_down, scraped_at)).alias("down_from"),
            F.min(F.when(~is_down, scraped_at)).alias("recovered_at"),
            F.count_if(is_down).alias("failed_scrapes"),
        )
        .filter("failed_scrapes > 0")
        .withColumn(
            "down_seconds", seconds_between(F.col("down_from"), F.col("recovered_at"))
        )
        .drop("ups_before")
    )
