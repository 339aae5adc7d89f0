"""Consecutive row numbering without sorting large inputs in a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raillake.runtime import materialize

# Up to this many rows, the overhead of a distributed sort outweighs its benefit.
MAX_SINGLE_PARTITION_ROWS = 20_000


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "position",
    within: Sequence[str] = (),
    split_above: int = MAX_SINGLE_PARTITION_ROWS,
) -> DataFrame:
    """Add ``output_col``, a consecutive 1-based row number per ``within`` group, ordered by ``order_by``.

    ``order_by`` must have no ties. Inputs with more than ``split_above`` rows are range-partitioned, so a
    large group spans many tasks, and each partition is numbered independently. An offset per partition and
    group then converts the local numbers to global ones. The sorted rows are materialized because range
    boundaries are sampled, and the offsets and rows must use the same boundaries.
    """
    df = materialize(df)
    if df.limit(split_above + 1).count() <= split_above:
        return _number_in_single_partition(df, order_by, output_col, within)
    sort_keys = [*within, *order_by]
    partitioned = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_local": F.monotonically_increasing_id(),
            }
        )
    ).withColumn("_group", F.struct(F.lit(0), *within))
    cumulative_window = Window.partitionBy("_group").orderBy("_range")
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(F.count("*").alias("size"), F.max("_local").alias("last"))
        .select(
            "_group",
            "_range",
            (F.sum("size").over(cumulative_window) - F.col("last")).alias("_shift"),
        )
    )
    # Without groups there is only one offset per shuffle partition, so broadcasting is safe.
    return partitioned.join(
        offsets if within else F.broadcast(offsets), ["_group", "_range"]
    ).select(*df.columns, (F.col("_local") + F.col("_shift")).alias(output_col))


def get_top_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, numbered from 1. Each task emits at most ``limit`` rows."""
    return _number_in_single_partition(
        df.orderBy(*order_by).limit(limit), order_by, output_col
    )


def _number_in_single_partition(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    if within:
        return df.withColumn(
            output_col,
            F.row_number()
            .over(Window.partitionBy(*within).orderBy(*order_by))
            .cast("bigint"),
        )
    return (
        df.coalesce(1)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, F.monotonically_increasing_id() + 1)
    )
