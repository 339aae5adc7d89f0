"""Test SimHash fingerprints and clusters against reference implementations."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from raillake.llm.queries import near_duplicate_texts
from raillake.llm.simhash import (
    PivotTable,
    drop_near_duplicates,
    cluster_fingerprints,
    cluster_by_simhash,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_documents,
    reference_components,
    generate_text,
)
from tests.support import read_raw_rows, collect_sorted_tuples


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_clusters(fingerprints, max_distance=4):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_components(fingerprints, edges)


def flip_random_bits(rng, fingerprint, num_bits):
    return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def to_signed_int64(values):
    return np.array(values, np.uint64).view(np.int64)


def test_near_duplicate_query_matches_brute_force(spark, larger_sample_dir):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_raw_rows(larger_sample_dir, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", cluster_id)
        for doc_id, cluster_id in reference_clusters(fingerprints).items()
    ]
    assert collect_sorted_tuples(
        near_duplicate_texts(spark, larger_sample_dir)
    ) == sorted(expected)


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
@pytest.mark.parametrize("corpus_size", [10, 10**11])
def test_fingerprints_within_hamming_distance_share_a_bucket(distance, corpus_size):
    rng = random.Random(distance)
    pivot_table = PivotTable.sized_for(corpus_size, distance)
    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    near_duplicates = [
        flip_random_bits(rng, fingerprint, distance) for fingerprint in fingerprints
    ]
    assert (
        (
            pivot_table.cells(to_signed_int64(fingerprints))
            == pivot_table.cells(to_signed_int64(near_duplicates))
        )
        .any(axis=1)
        .all()
    )


def test_pivot_table_prunes_most_pairs_without_false_negatives():
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(100)]
    fingerprints += [
        flip_random_bits(rng, fingerprint, 4) for fingerprint in fingerprints
    ]
    group_ids = np.zeros(len(fingerprints), np.int8)
    pairs = np.hstack(
        list(
            PivotTable.sized_for(200, 4).survivors(
                to_signed_int64(fingerprints), group_ids, group_ids
            )
        )
    )
    candidate_pairs = {tuple(sorted(pair)) for pair in pairs.T}
    assert (
        candidate_pairs >= {(i, i + 100) for i in range(100)}
        and len(candidate_pairs) < 0.05 * 200 * 199 / 2
    )


def test_clustering_handles_skewed_buckets_and_transitive_matches(spark):
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    fingerprints = [
        flip_random_bits(rng, centre, rng.randint(3, 6)) for _ in range(150)
    ] + [rng.getrandbits(64)]
    for step in range(40):
        fingerprints.append(
            flip_random_bits(rng, fingerprints[-1], 5 if step == 20 else 4)
        )
    fingerprints += fingerprints[:1] * 80
    rng.shuffle(fingerprints)
    fingerprints_df = spark.createDataFrame(
        list(enumerate(to_signed_int64(fingerprints).tolist())),
        "doc_id bigint, bits bigint",
    )
    actual = dict(
        collect_sorted_tuples(
            cluster_fingerprints(fingerprints_df, part_rows=8), "doc_id", "component_id"
        )
    )
    assert (
        actual == reference_clusters(dict(enumerate(fingerprints)))
        and 3 < len(set(actual.values())) < 150
    )


def test_edge_case_rows_are_fingerprinted_and_deduplicated(spark):
    long_text = generate_text(1, 200_000)
    text = generate_text(2)
    rows = [
        (0, None),
        (1, " \v\n"),
        (2, "A  b"),
        (3, "a\tB"),
        (4, "É\xa0b"),
        (5, long_text),
    ]
    rows += [(6, text), (6, text), (None, text)]
    edge_cases_df = spark.createDataFrame(
        [(*row, None, None) for row in rows], DOCUMENT_SCHEMA
    )
    edge_cases_df = edge_cases_df.withColumns(
        {name: F.lit("clash") for name in ("bits", "stays", "component_id", "kept")}
    )
    canonical_ids = {1: 0, 3: 2, None: 6}
    expected = [
        (doc_id, f"{reference_simhash(text):016x}", canonical_ids.get(doc_id, doc_id))
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(cluster_by_simhash(edge_cases_df)) == [
        expected[-1],
        *expected[:-1],
    ]
    deduplicated_df = drop_near_duplicates(edge_cases_df)
    assert deduplicated_df.columns == edge_cases_df.columns and collect_sorted_tuples(
        deduplicated_df, "doc_id"
    ) == [(None,), (0,), (2,), (4,), (5,), (6,)]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_simhash(make_documents(spark, [])).isEmpty()
