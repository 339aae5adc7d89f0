"""Ordered computations over series that may be too long for one task.

A window partitioned by a series' key sends the whole series to one task. These operators also take
a ``block`` expression, which must never decrease along the order, such as the five-minute period
of a timestamp. They work within blocks and pass only a summary of each block along the series.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column | str,
    block: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the series' preceding row, null for its first.

    ``order`` must be unique within a series.
    """

    def preceding(window: WindowSpec) -> Column:
        return F.lag(F.struct(*columns)).over(window)

    in_block = Window.partitionBy(*keys, "_block").orderBy(order)
    linked = rows.withColumn("_block", block).withColumns(
        {
            "previous": preceding(in_block),
            "_closes": F.lead(F.lit(False), 1, True).over(in_block),
        }
    )
    opens = F.col("previous").isNull()
    # Both branches read every column, so they share one shuffle.
    openers = (
        linked.filter(opens | F.col("_closes"))
        .withColumn("_before", preceding(Window.partitionBy(*keys).orderBy(order)))
        .filter(opens)
        .withColumn("previous", F.col("_before"))
    )
    result = [*rows.columns, "previous"]
    return linked.filter(~opens).select(result).unionByName(openers.select(result))


def running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    amount: str,
    name: str,
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the series up to and including each row.

    Keys and amounts must not be null, and ``order`` must be unique within a series.
    """
    blocked = rows.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    carried = F.sum("total").over(Window.partitionBy(*keys).orderBy("_block")) - F.col(
        "total"
    )
    carries = (
        blocked.groupBy(block_keys)
        .agg(F.sum(amount).alias("total"))
        .select(*block_keys, carried.alias("_carried"))
    )
    in_block = F.sum(amount).over(Window.partitionBy(block_keys).orderBy(order))
    return (
        blocked.withColumn(name, in_block)
        .join(carries, block_keys)
        .select(*rows.columns, (F.col(name) + F.col("_carried")).alias(name))
    )


def sliding_sums(
    rows: DataFrame,
    keys: Sequence[str],
    tick: Column,
    ticks: int,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Sum ``amounts`` per key and ``tick``, each row counting from its tick for ``ticks`` ticks.

    Rows are summed per tick first, so only those sums are repeated for the overlapping windows.
    """
    per_tick = rows.groupBy(*keys, tick.alias("tick")).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    covered = F.explode(F.sequence("tick", F.col("tick") + (ticks - 1)))
    return (
        per_tick.withColumn("tick", covered)
        .groupBy(*keys, "tick")
        .agg(*(F.sum(name).alias(name) for name in amounts))
    )
