"""Near-duplicate detection for embeddings using a forest of random-projection spill trees.

Each tree node splits its vectors with its own random hyperplane through the origin. Vectors near the
hyperplane spill into both children, which keeps most similar pairs together. Candidate pairs within each leaf
are verified by exact cosine similarity, and the links from all trees are merged into connected components.

Each tree has two stages. Top-level trees partition a group into branches that fit in a task; only this stage
needs a shuffle. Each task then builds many local subtrees on its branch, so the forest has one tree for every
combination of top-level tree and subtree.

Hyperplanes are selected by hash, so there is no training and a pair's recall depends only on its angle.
Vectors concentrated in a narrow cone produce large leaves, which increases run time but does not reduce recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raillake.llm.batches import to_list_array, runs, splitmix64, rebatch_by_key
from raillake.llm.tiles import label_components, partition_into_tiles
from raillake.operators.graph import find_component_roots
from raillake.operators.joins import lookup
from raillake.runtime import stage

NUM_HYPERPLANES = 2048
VALUES_PER_BATCH = 1 << 14
ROWS_PER_BATCH = 128
# Subtrees are cheap because they need no shuffle, so they get only this fraction of the false-negative budget.
SUBTREE_MISS_RATE = 0.1
VALID_EMBEDDING_FILTER = """vec_id is not null and label is not null and exists(embedding, x -> x != 0)
    and forall(embedding, x -> x is not null and abs(x) < double('inf'))"""


@dataclass(frozen=True)
class ForestConfig:
    """Search parameters for the random-projection forest.

    Top-level trees are deep enough for branches of about ``branch_size`` vectors, and subtrees for leaves of about
    ``leaf_size``. A vector spills if it is within ``spill`` standard deviations of a hyperplane. There are at least
    ``min_trees`` subtrees, and enough trees in both stages to find a pair exactly at the ``threshold``
    with probability ``recall``; more similar pairs have higher recall.
    """

    threshold: float = 0.93
    branch_size: int = 3072
    leaf_size: int = 128
    spill: float = 0.1
    min_trees: int = 8
    recall: float = 0.99
    seed: int = 0

    def depth(self, num_vectors: int, target_size: int) -> int:
        """Return the depth needed to split ``num_vectors`` into nodes of about ``target_size`` vectors."""
        return max(
            0,
            math.ceil(
                math.log(target_size / num_vectors, NormalDist().cdf(self.spill))
            ),
        )

    def trees(self, depth: int, miss_rate: float) -> int:
        """Return the tree count needed at this depth to miss at most ``miss_rate`` of the pairs at the threshold."""
        normal = NormalDist()
        angle = max(math.acos(self.threshold), 1e-3)
        band = 2 * self.spill / angle
        split_prob = (
            2 * angle * normal.pdf(0) * (normal.pdf(band) - band * normal.cdf(-band))
        )
        return math.ceil(math.log(miss_rate, max(1 - (1 - split_prob) ** depth, 1e-9)))

    def planes(self, dim: int) -> np.ndarray:
        """Generate the pool of hyperplanes that nodes select from, for vectors of dimension ``dim``."""
        return np.random.default_rng(self.seed).standard_normal((NUM_HYPERPLANES, dim))

    def branches(
        self, embeddings: pa.Array, groups: np.ndarray, group_sizes: np.ndarray
    ) -> pa.ListArray:
        """Return each vector's branch IDs across all top-level trees of its group."""
        dims = embeddings.value_lengths().to_numpy()
        assignments = []
        sizes, size_indices = np.unique(group_sizes, return_inverse=True)
        depths = np.array([self.depth(size, self.branch_size) for size in sizes])[
            size_indices
        ]
        for dim, depth in np.unique(np.column_stack([dims, depths]), axis=0):
            rows = np.flatnonzero((dims == dim) & (depths == depth))
            roots = groups[rows, None] + np.arange(
                self.trees(depth, (1 - SUBTREE_MISS_RATE) * (1 - self.recall))
            )
            indices, branches = self._descend(
                _normalise_vectors(embeddings.take(rows)),
                roots,
                self.planes(dim),
                depth,
            )
            assignments.append((rows[indices], branches))
        rows, branches = map(np.concatenate, zip(*assignments))
        order = np.argsort(rows, kind="stable")
        return to_list_array(rows[order], branches[order], len(embeddings))

    def leaves(self, vectors: np.ndarray, planes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the sorted indices of the unit vectors in each subtree leaf that has more than one.

        All branches use the same subtrees, so a pair is found either in every branch it shares or in none.
        """
        depth = max(1, self.depth(self.branch_size, self.leaf_size))
        num_subtrees = max(
            self.min_trees, self.trees(depth, SUBTREE_MISS_RATE * (1 - self.recall))
        )
        rows, leaves = self._descend(
            vectors, np.tile(~np.arange(num_subtrees), (len(vectors), 1)), planes, depth
        )
        order = np.lexsort((rows, leaves))
        return (
            rows[order[start:end]]
            for start, end in runs(leaves[order])
            if end - start > 1
        )

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find links in batches sorted by tile, yielding each linked vector's component root and link count per tile."""
        get_planes = cache(self.planes)
        for members in rebatch_by_key(batches, "tile"):
            (batch,), summaries = members.combine_chunks().to_batches(), [
                np.zeros((3, 0), np.int64)
            ]
            for tile in (
                batch[start:end]
                for start, end in runs(batch["tile"].to_numpy())
                if end - start > 1
            ):
                tile = tile.sort_by("side")
                vectors = _normalise_vectors(tile["embedding"])
                summaries.append(
                    _summarise_tile_links(
                        tile,
                        self._verify(
                            vectors,
                            tile["side"].to_numpy(),
                            get_planes(vectors.shape[1]),
                        ),
                    )
                )
            yield pa.record_batch(list(np.hstack(summaries)), ["src", "dst", "links"])

    def _descend(
        self, vectors: np.ndarray, roots: np.ndarray, planes: np.ndarray, depth: int
    ) -> np.ndarray:
        """Route vectors ``depth`` levels down from their roots. Return a 2 x N array of vector indices and node IDs."""
        assignments = []
        for batch in _iter_batches(
            np.arange(len(vectors)), math.ceil(VALUES_PER_BATCH / vectors.shape[1])
        ):
            rows = np.repeat(batch, roots.shape[1])
            nodes = splitmix64(roots[batch].ravel())
            for _ in range(depth):
                projections = np.einsum(
                    "ij,ij->i", vectors[rows], planes[nodes % NUM_HYPERPLANES]
                )
                below = projections < self.spill
                above = projections >= -self.spill
                rows = np.concatenate([rows[below], rows[above]])
                nodes = splitmix64(np.concatenate([nodes[below], ~nodes[above]]))
            assignments.append([rows, nodes.view(np.int64)])
        return np.hstack(assignments)

    def _verify(
        self, vectors: np.ndarray, sides: np.ndarray, planes: np.ndarray
    ) -> np.ndarray:
        """Return an upper-triangular mask of the pairs in a tile that share a leaf and meet the threshold.

        ``sides`` must be sorted in ascending order.
        """
        matches = np.zeros((len(vectors), len(vectors)), bool)
        for members in self.leaves(vectors, planes):
            for left in _iter_batches(members[sides[members] <= 0], ROWS_PER_BATCH):
                right = members[(sides[members] >= 0) & (members > left[0])]
                verified = (vectors[left] @ vectors[right].T >= self.threshold) & (
                    left[:, None] < right
                )
                if verified.any():
                    matches[np.ix_(left, right)] = verified
        return matches


def cluster_embeddings(
    embeddings: DataFrame, forest: ForestConfig = ForestConfig(), part_rows: int = 4096
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    For each input row (``vec_id``, ``embedding``, ``label``), return ``vec_id``, ``n_links``, ``component_id``
    and ``kept``.

    Vectors with the same label and dimension are linked if they share a leaf and their double-precision cosine
    similarity meets the threshold. ``n_links`` counts the other rows linked directly, ``component_id`` is the
    minimum ID in the component, and ``kept`` flags the row with that ID. Identical vectors are deduplicated before
    the search. Branches larger than ``part_rows`` are split across tasks; pairs are counted locally, never shuffled.

    A row has no links if its ID, label or vector is null, or if the vector is empty, all zeros, or contains a null
    or non-finite value. Duplicate rows link to each other. Other columns are ignored.
    """
    # Join components back to rows on this 128-bit digest to avoid shuffling the vectors.
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), "label", "embedding").alias(half)
            for half in ("high", "low")
        )
    )
    keys = {
        "digest": F.when(F.expr(VALID_EMBEDDING_FILTER), digest),
        "group": F.xxhash64("label", F.size("embedding")),
    }
    rows = embeddings.select("vec_id", "label", "embedding").withColumns(keys)
    vectors = rows.filter("digest is not null").groupBy("digest", "group", "embedding")
    vectors = vectors.agg(F.min("vec_id").alias("lowest"), F.count("*").alias("copies"))
    vectors = stage(
        vectors.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors"
    )

    @F.arrow_udf("array<bigint>")
    def assign_branches(
        values: pa.Array, groups: pa.Array, group_sizes: pa.Array
    ) -> pa.Array:
        return forest.branches(values, groups.to_numpy(), group_sizes.to_numpy())

    with_group_sizes = lookup(
        vectors,
        stage(vectors.groupBy("group").count(), "group-sizes"),
        ["group"],
        "inner",
    )
    with_branches = with_group_sizes.withColumn(
        "cells", assign_branches.asNondeterministic()("embedding", "group", "count")
    )
    members = partition_into_tiles(
        with_branches, ["node", "copies", "embedding", "cell", "cells"], part_rows
    )
    links = stage(
        members.mapInArrow(forest.link, "src bigint, dst bigint, links bigint"),
        "vector-links",
    )

    degrees = links.groupBy(F.col("src").alias("node")).agg(
        F.sum("links").alias("links")
    )
    linked = stage(
        label_components(links)
        .join(degrees, "node")
        .join(vectors.select("node", "lowest"), "node"),
        "linked",
    )
    with_min_ids = lookup(
        linked,
        linked.groupBy("component").agg(F.min("lowest").alias("first")),
        ["component"],
    )
    components = vectors.drop("embedding").join(
        with_min_ids.select("node", "links", "first"), "node", "left"
    )
    clustered = lookup(
        rows.select("vec_id", "digest"),
        components.filter("copies > 1 or links > 0"),
        ["digest"],
    ).selectExpr(
        "vec_id",
        "nvl(copies - 1, 0) + nvl(links, 0) as n_links",
        "coalesce(first, lowest, vec_id) as component_id",
    )
    return clustered.withColumn("kept", F.expr("vec_id <=> component_id"))


def _summarise_tile_links(tile: pa.RecordBatch, matches: np.ndarray) -> np.ndarray:
    """Return a 3 x N array of node, local component root and linked row count, for links counted in this tile."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    branches = tile["cells"]
    indices = np.arange(len(tile))
    roots = indices
    link_counts = np.zeros(len(tile), np.int64)
    for left in _iter_batches(np.flatnonzero(matches.any(axis=1)), ROWS_PER_BATCH):
        right = np.flatnonzero(matches[left].any(axis=0))
        counted_elsewhere = _shares_earlier_branch(
            branches.take(left), branches.take(right), tile["cell"][0].as_py()
        )
        new_links = matches[np.ix_(left, right)] & ~counted_elsewhere
        link_counts[left] += new_links @ copies[right]
        link_counts[right] += copies[left] @ new_links
        left_pos, right_pos = np.nonzero(
            new_links & (roots[left, None] != roots[right])
        )
        roots = find_component_roots(
            np.hstack([[indices, roots], [left[left_pos], right[right_pos]]])
        )
    return np.array([nodes, nodes[roots], link_counts])[:, link_counts > 0]


def _shares_earlier_branch(
    left: pa.ListArray, right: pa.ListArray, current_branch: int
) -> np.ndarray:
    """Flag pairs that also share a branch with a lower ID. A link is counted only in the lowest shared branch."""
    shared = np.intersect1d(left.flatten().to_numpy(), right.flatten().to_numpy())
    earlier = shared[shared < current_branch]

    def build_membership_matrix(branches: pa.ListArray) -> np.ndarray:
        rows = branches.value_parent_indices().to_numpy()
        branch_ids = branches.flatten().to_numpy()
        matrix = np.zeros((len(branches), len(earlier)), np.float32)
        is_earlier = np.isin(branch_ids, earlier)
        matrix[rows[is_earlier], np.searchsorted(earlier, branch_ids[is_earlier])] = 1
        return matrix

    return build_membership_matrix(left) @ build_membership_matrix(right).T > 0


def _normalise_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors = embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _iter_batches(indices: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    return (
        indices[start : start + batch_size]
        for start in range(0, len(indices), batch_size)
    )
