"""Connected components and shortest paths, implemented as iterative joins.

Edges have the columns ``layer``, ``src`` and ``dst``. Layers are independent graphs that are processed
in the same iterations. Node IDs are 64-bit integers. Each iteration is checkpointed to shared storage, so
losing an executor costs at most one iteration. Both algorithms run until convergence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raillake.operators.joins import lookup, union_all
from raillake.runtime import materialize, stage

NODE_KEY = ["layer", "node"]
HOPS_PER_STEP = 2
# Cap the shortcut length so that its sums cannot overflow. Longer chains use several shortcuts.
MAX_SHORTCUT_LEGS = 1 << 20
# Arrow batches hold 10,000 edges by default, so a task buffers at most two million edges.
BATCHES_PER_MERGE = 200


def connected_components(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return the ``component`` (its minimum node ID) and component ``size`` for each ``layer`` and ``node``.

    Uses randomized contraction. Each iteration assigns new pseudo-random ranks and merges every node into the
    lowest-ranked node that any single task finds it connected to. The candidates include all direct neighbours,
    so the graph shrinks by a constant factor on average and even long chains take O(log n) iterations (Bögeholz,
    Brand and Todor, ICDE 2020). The root mappings are then composed in reverse order.
    Larger tasks merge more per iteration, so small partitions are coalesced to about ``edges_per_task`` edges.
    """
    edges = materialize(_simplify_edges(edges))
    mappings = [nodes.selectExpr(*NODE_KEY, "node as root")]
    while edge_count := edges.count():
        mapping = stage(
            _choose_roots(
                edges.coalesce(ceil(edge_count / edges_per_task)), seed=len(mappings)
            ),
            "merge",
        )
        edges = materialize(
            _simplify_edges(
                _remap_nodes(_remap_nodes(edges, "src", mapping), "dst", mapping)
            )
        )
        mappings.append(mapping)

    roots = stage(
        reduce(
            lambda acc, previous: _remap_nodes(previous, "root", acc),
            reversed(mappings),
        ),
        "roots",
    )
    components = roots.groupBy("layer", "root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(roots, components, ["layer", "root"]).drop("root")


def find_component_roots(endpoints: np.ndarray) -> np.ndarray:
    """Return the minimum node ID in each node's component, given a 2 x N array of zero-based edge endpoints."""
    roots = np.arange(endpoints.max(initial=-1) + 1)
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _choose_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Compute candidate roots within each partition, then select the lowest-ranked candidate for each node."""
    ranked_edges = edges.selectExpr(
        "int(layer)", "src", "dst", f"xxhash64({seed}, src)", f"xxhash64({seed}, dst)"
    )
    candidate_roots = ranked_edges.mapInArrow(
        _propose_roots, "layer int, node bigint, root bigint"
    )
    return candidate_roots.groupBy(NODE_KEY).agg(
        F.expr(f"min_by(root, xxhash64({seed}, root)) as root")
    )


def _propose_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while buffered_batches := list(islice(batches, BATCHES_PER_MERGE)):
        columns = np.array(
            [
                column.to_numpy()
                for column in pa.Table.from_batches(buffered_batches).columns
            ]
        )
        for layer in np.unique(columns[0]):
            endpoints, ranks = np.split(columns[1:, columns[0] == layer], 2)
            _, first_indices, local_ids = np.unique(
                ranks.ravel(), return_index=True, return_inverse=True
            )
            nodes = endpoints.ravel()[first_indices]
            roots = nodes[find_component_roots(local_ids.reshape(endpoints.shape))]
            yield pa.record_batch(
                {
                    "layer": np.full(len(nodes), layer, np.int32),
                    "node": nodes,
                    "root": roots,
                }
            )


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their roots in ``mapping``, leaving unmapped IDs unchanged."""
    joined = lookup(df, mapping.toDF("layer", column, "merged"), ["layer", column])
    remap_expr = f"coalesce(merged, {column}) as {column}"
    return joined.selectExpr(
        *(remap_expr if name == column else name for name in df.columns)
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    undirected = edges.selectExpr(
        "layer", "least(src, dst) as src", "greatest(src, dst) as dst"
    )
    return undirected.filter("src != dst").distinct()


def cheapest_paths(
    sources: DataFrame, edges: DataFrame, shortcuts_after: int = 12
) -> DataFrame:
    """Return the minimum ``cost`` from any source per reachable ``layer`` and ``node``, with fewest ``legs`` on ties.

    Edges are directed and have a non-negative integer ``cost``. Each hop extends only the paths that
    improved in the previous hop, and each iteration runs several hops between checkpoints. A search that
    exceeds ``shortcuts_after`` iterations is assumed to be traversing long chains, so shortcut edges are added.
    """
    base_edges = edges.selectExpr(
        "layer", "src as node", "dst", "bigint(cost) as extra_cost", "1 as extra_legs"
    )
    search_edges = stage(base_edges, "moves")
    best_paths = materialize(
        sources.selectExpr(*NODE_KEY, "0L as cost", "0 as legs", "true as improved")
    )
    iteration = 0
    while not best_paths.filter("improved").isEmpty():
        if iteration == shortcuts_after:
            search_edges = stage(
                union_all([search_edges, *_build_shortcuts(base_edges)]).select(
                    search_edges.columns
                ),
                "moves",
            )
        for _ in range(HOPS_PER_STEP):
            best_paths = _relax_edges(best_paths, search_edges)
        best_paths = materialize(best_paths)
        iteration = iteration + 1
    return best_paths.drop("improved")


def _build_shortcuts(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcut edges of 2, 4, 8, ... legs through nodes with one successor, excluding the preceding node.

    Uses path doubling. A path is keyed by its start ``node`` and ``first`` hop, and is joined to the path
    from its ``dst`` via ``onward``. Each edge starts at most one path of each length.
    """
    edges = edges.groupBy(*NODE_KEY, "dst", "extra_legs").agg(
        F.min("extra_cost").alias("extra_cost")
    )
    successors = edges.groupBy("layer", F.col("node").alias("reached")).agg(
        F.when(F.count("*") <= 2, F.array(F.min("dst"), F.max("dst"))).alias("exits")
    )
    next_hops = F.array_except("exits", F.array("node"))
    paths = lookup(
        edges, successors.withColumnRenamed("reached", "dst"), ["layer", "dst"]
    ).select(
        *edges.columns,
        F.col("dst").alias("first"),
        F.when(F.size(next_hops) == 1, F.get(next_hops, 0)).alias("onward"),
    )
    paths, length = stage(paths, "runs"), 1
    # Paths around a cycle would double forever, but no shortest path has more legs than there are edges.
    max_length = min(paths.count(), MAX_SHORTCUT_LEGS)
    while length < max_length and not paths.filter("onward is not null").isEmpty():
        suffixes = paths.selectExpr(
            "layer", "node as dst", "first as onward", "struct(*) as rest"
        )
        doubled = lookup(
            paths, suffixes, ["layer", "dst", "onward"], "inner"
        ).selectExpr(
            *NODE_KEY,
            "first",
            "rest.dst",
            "rest.onward",
            "extra_cost + rest.extra_cost as extra_cost",
            "extra_legs + rest.extra_legs as extra_legs",
        )
        paths, length = stage(doubled, "runs"), 2 * length
        yield paths


def _relax_edges(best_paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend the improved paths along their outgoing edges and keep the best path to each node."""
    frontier = lookup(edges, best_paths.filter("improved"), NODE_KEY, "inner")
    extended_paths = frontier.selectExpr(
        "layer", "dst", "cost + extra_cost", "legs + extra_legs", "true"
    )
    paths = best_paths.withColumn("improved", F.lit(False)).union(extended_paths)
    # False sorts first, so a path that ties with the current best is not marked as improved.
    return (
        paths.groupBy(NODE_KEY)
        .agg(F.expr("min(struct(cost, legs, improved)) as path"))
        .select(*NODE_KEY, "path.*")
    )
