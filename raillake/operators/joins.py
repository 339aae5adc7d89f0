"""Join and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTITION_COUNT_UPPER_BOUND = 1 << 24
# Bloom filter size: at most 524,288 64-bit words, regardless of the number of keys.
SIEVE_BITS = 1 << 25


def reset_partitioning(rows: DataFrame) -> DataFrame:
    """Discard the known partitioning so the next join or aggregation adds its own shuffle. Moves no data.

    Adaptive query execution (AQE) splits a skewed join key only if the join shuffles both sides and no
    downstream operator requires rows with the same key to be co-located.
    """
    return rows.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with few rows per key.

    No broadcast hint is applied; Spark broadcasts the table automatically if its size is under the
    threshold. Otherwise, AQE splits skewed partitions across multiple tasks, even if the table has
    just been aggregated on the join keys.
    """
    return rows.join(reset_partitioning(table), list(keys), how)


def flag_candidates(
    rows: DataFrame, table: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: true if ``key`` may be in ``table``, false if it definitely is not.

    Only a single-hash Bloom filter is broadcast, and ``rows`` is not shuffled. Null is treated as a
    regular key value. Both key columns must have the same data type.
    """
    bit_index = f"pmod(xxhash64({key}), {SIEVE_BITS})"
    word_index = F.expr(f"{bit_index} div 64").alias("_word")
    mask = F.expr(f"shiftleft(1L, int({bit_index} % 64))")
    bloom_filter = table.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    joined = rows.select("*", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    return joined.withColumn(
        output_col, F.zeroifnull("_bits").bitwiseAND(mask) != 0
    ).drop("_word", "_bits")


def split_candidates(
    rows: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches in ``table`` and definite non-matches."""
    flagged = flag_candidates(rows, table, key, "_candidate")
    return flagged.filter("_candidate").drop("_candidate"), flagged.filter(
        "not _candidate"
    ).drop("_candidate")


def prefiltered_semi_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Run an exact semi join with a Bloom filter prefilter.

    Most non-matching rows are never shuffled, even if ``table`` is too large to broadcast.
    """
    candidates, _ = split_candidates(rows, table, key)
    return candidates.join(table, key, "semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
