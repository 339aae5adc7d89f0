"""Tests for random projection forest clustering against a brute-force all-pairs reference."""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from raillake.llm.embeddings import ForestConfig, cluster_embeddings
from raillake.llm.queries import near_duplicate_vectors
from tests.llm.support import reference_components
from tests.support import read_raw_rows, collect_sorted_tuples

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, generate a random unit vector with exactly the given cosine similarity to it."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalise(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def reference_clusters(ids, vectors, labels):
    adjacency = (
        l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.93
    ) & np.equal.outer(labels, labels)
    component_ids = reference_components(
        ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(adjacency, 1)))]
    )
    return sorted(
        (vec_id, num_links - 1, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, num_links in zip(ids, adjacency.sum(axis=1))
    )


@pytest.mark.parametrize("group_size", [100, 10**4, 10**7])
def test_pairs_at_similarity_threshold_share_leaf_at_any_depth(group_size):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalise(rng.normal(size=(400, 64)))
    forest = ForestConfig()
    vectors = np.vstack([base_vectors, make_vectors_at_cosine(rng, base_vectors, 0.93)])
    branches = forest.branches(
        pa.array(vectors.tolist()), np.zeros(800, np.int64), np.full(800, group_size)
    )
    branches, shares_leaf = [
        set(branch_ids) for branch_ids in branches.to_pylist()
    ], np.zeros((800, 800), bool)
    for members in forest.leaves(vectors, forest.planes(64)):
        shares_leaf[np.ix_(members, members)] = True

    def compute_candidate_rate(pairs):
        return np.mean(
            [shares_leaf[a, b] and bool(branches[a] & branches[b]) for a, b in pairs]
        )

    assert compute_candidate_rate(zip(range(400), range(400, 800))) >= 0.97
    if group_size > 100:
        assert compute_candidate_rate(pairwise(range(400))) < 0.25


@pytest.mark.parametrize("branch_size, part_rows", [(64, 20), (1000, 1000)])
def test_counts_links_once_across_trees_tiles_and_duplicates(
    spark, branch_size, part_rows
):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalise(rng.normal(size=(120, 32)))
    chain = [base_vectors[:1]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.95))
    dense_cluster = make_vectors_at_cosine(
        rng, np.repeat(base_vectors[1:2], 300, axis=0), 0.965
    )
    near_threshold = make_vectors_at_cosine(
        rng, base_vectors[:40], 0.9301
    ), make_vectors_at_cosine(rng, base_vectors[40:80], 0.9299)
    vectors = np.vstack(
        [
            base_vectors,
            *near_threshold,
            *chain,
            dense_cluster,
            np.repeat(dense_cluster[:1], 30, axis=0),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    labels = (rng.random(len(vectors)) < 0.15).astype(int).tolist()
    embeddings = spark.createDataFrame(list(zip(ids, vectors.tolist(), labels)), SCHEMA)
    forest = ForestConfig(branch_size=branch_size, leaf_size=16, recall=0.999999)
    actual = cluster_embeddings(embeddings, forest, part_rows)
    assert collect_sorted_tuples(actual) == reference_clusters(ids, vectors, labels)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    unlinked_rows = [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    unlinked_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 0),
        (None, [1.0, 2.0], 0),
    ]
    linked_rows = [
        (30, [1e300, 2e300], 0),
        (31, [1e-300, 2e-300], 0),
        (31, [1e-300, 2e-300], 0),
    ]
    embeddings = spark.createDataFrame(unlinked_rows + linked_rows, SCHEMA).withColumns(
        {"node": F.lit("clash"), "n_links": F.lit("clash")}
    )
    singletons = [
        (vec_id, 0, vec_id, True)
        for vec_id, _, _ in [unlinked_rows[-1], *unlinked_rows[:-1]]
    ]
    assert collect_sorted_tuples(cluster_embeddings(embeddings)) == [
        *singletons,
        (30, 2, 30, True),
        (31, 2, 30, False),
        (31, 2, 30, False),
    ]
    assert cluster_embeddings(embeddings.limit(0)).isEmpty()


def test_clustering_ignores_sign_of_zero(spark):
    embeddings = spark.createDataFrame(
        [(1, [0.0, 1.0], 0), (2, [-0.0, 1.0], 0), (3, [0.0, 1.0], 1)], SCHEMA
    )
    assert collect_sorted_tuples(cluster_embeddings(embeddings)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_query_matches_brute_force(spark, sample_dir):
    ids, vectors, labels = zip(
        *(row.values() for row in read_raw_rows(sample_dir, "embeddings"))
    )
    assert collect_sorted_tuples(
        near_duplicate_vectors(spark, sample_dir)
    ) == reference_clusters(ids, np.array(vectors), labels)
