"""Shared helpers for near-duplicate detection: tiling cells of any size for comparison, and labelling clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raillake.operators.graph import connected_components
from raillake.operators.joins import lookup
from raillake.runtime import stage


def partition_into_tiles(
    nodes: DataFrame, columns: Sequence[str], rows_per_part: int
) -> DataFrame:
    """Explode each ``node`` by its ``cells`` and return ``columns``, partitioned and sorted by ``tile``.

    A cell with more than ``rows_per_part`` nodes is hashed into parts of about that size. Each pair of
    parts forms a tile, which spreads a skewed cell across many tasks. Any two nodes in a cell share
    exactly one tile in which the product of their ``side`` values is not positive.
    """
    members = nodes.withColumn("cell", F.explode("cells"))
    skewed_cells = (
        members.groupBy("cell")
        .agg(F.ceil(F.count("*") / rows_per_part).alias("parts"))
        .filter("parts > 1")
    )
    return (
        lookup(members, stage(skewed_cells, "crowded-cells"), ["cell"])
        .withColumn("part", F.expr("pmod(xxhash64(node), coalesce(parts, 1))"))
        .withColumn("other", F.expr("explode(sequence(0L, coalesce(parts, 1) - 1))"))
        .selectExpr(
            "xxhash64(cell, least(part, other), greatest(part, other)) as tile",
            "tinyint(sign(part - other)) as side",
            *columns,
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
    )


def label_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` in the (``src``, ``dst``) pairs with its ``component``, the lowest reachable node id."""
    edges = pairs.selectExpr("0 as layer", "src", "dst")
    nodes = edges.selectExpr("layer", "explode(array(src, dst)) as node").distinct()
    return connected_components(nodes, edges).select("node", "component")
