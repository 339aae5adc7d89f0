"""Test the factorization machine against a reference implementation and the toxicity model on held-out data."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from raillake.llm.factorization import FactorizationMachine
from raillake.llm.queries import toxicity_scores
from raillake.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import DOCUMENT_SCHEMA, make_documents, generate_text
from tests.support import read_raw_rows, collect_dicts, collect_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Made-up slurs and groups: each slur is toxic only when paired with its target group.
SLURS = ("grumph", "blarg")
GROUPS = ("zorbs", "quills")
TEXTS = [
    f"{generate_text(doc_id, 8)} {SLURS[doc_id % 2]} {GROUPS[doc_id // 2 % 2]}"
    for doc_id in range(600)
]
TOXIC_LABELS = [int(doc_id % 2 == doc_id // 2 % 2) for doc_id in range(600)]


def fit_model(spark, **options):
    edge_case_labels = [(None, 1), (0, None), (0, 1), (9999, 1)]
    labels_df = spark.createDataFrame(
        [*enumerate(TOXIC_LABELS[:400]), *edge_case_labels], LABEL_SCHEMA
    )
    return fit_toxicity(make_documents(spark, TEXTS), labels_df, **options)


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark)


def test_factorization_machine_matches_reference_probabilities_and_numerical_gradients():
    rng = np.random.default_rng(0)
    rows = [[0, 2, 3], [], [1], [0, 1, 2, 3], []]
    labels = np.array([1, 0, 1, 0, 1])
    fm = FactorizationMachine(
        rng.normal(size=1), rng.normal(size=4), rng.normal(size=(3, 4))
    )
    sparse_features = np.array(sum(rows, [])), np.array([len(row) for row in rows])

    def reference_probabilities():
        interactions = [
            sum(fm.factors[:, a] @ fm.factors[:, b] for a, b in combinations(row, 2))
            for row in rows
        ]
        logits = [
            fm.weights[row].sum() + interaction / max(len(row), 1) ** 0.5
            for row, interaction in zip(rows, interactions)
        ]
        return 1 / (1 + np.exp(-fm.bias - logits))

    def compute_log_loss():
        return -np.log(
            np.where(labels, reference_probabilities(), 1 - reference_probabilities())
        ).mean()

    assert fm.probabilities(*sparse_features) == pytest.approx(
        reference_probabilities()
    )
    for parameter, gradient in zip(
        (fm.bias, fm.weights, fm.factors), fm.gradients(*sparse_features, labels)
    ):
        for index in np.ndindex(parameter.shape):
            base_loss = compute_log_loss()
            parameter[index] += 1e-7
            assert gradient[index] == pytest.approx(
                (compute_log_loss() - base_loss) / 1e-7, abs=1e-4
            )


def test_learns_feature_interactions_that_linear_model_misses(spark, model):
    def compute_accuracy(candidate_model):
        scored_df = score_toxicity(make_documents(spark, TEXTS[400:]), candidate_model)
        predictions = [
            predicted
            for _, predicted in collect_sorted_tuples(scored_df, "doc_id", "predicted")
        ]
        return np.mean(np.equal(predictions, TOXIC_LABELS[400:]))

    assert (
        compute_accuracy(model) > 0.95
        and compute_accuracy(fit_model(spark, rank=0)) < 0.75
    )


def test_learns_rare_word_interactions_without_main_effects(spark):
    # Synthetic data: each word of a pair appears in 4% of texts. Half of those are toxic, matching the base rate.
    filler_words = [f"{i:03}x" for i in range(400)]
    rng = random.Random(0)
    pair_cases = [
        (f"{SLURS[slur]} {GROUPS[group]}", int(slur == group))
        for slur in (0, 1)
        for group in (0, 1)
    ]
    cases = (pair_cases + [("snarf", 1), ("", 0)] * 23) * 100
    documents_df = make_documents(
        spark, [" ".join([*rng.sample(filler_words, 120), words]) for words, _ in cases]
    )
    labels_df = spark.createDataFrame(
        [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(cases[:4000])],
        LABEL_SCHEMA,
    )
    scored_df = score_toxicity(
        documents_df.filter("doc_id >= 4000 and doc_id % 50 < 4"),
        fit_toxicity(documents_df, labels_df),
    )
    assert (
        np.mean(
            [
                predicted == cases[doc_id][1]
                for doc_id, predicted in collect_sorted_tuples(
                    scored_df, "doc_id", "predicted"
                )
            ]
        )
        > 0.9
    )


def test_scores_edge_case_rows_without_truncating_long_texts(spark, model):
    long_text = "filler " * 300_000 + "GRUMPH, zorbs!"
    rows = [
        (0, None),
        (1, ""),
        (None, "grumph zorbs"),
        (2, "grumph quills"),
        (2, "grumph quills"),
        (3, long_text),
    ]
    edge_cases_df = spark.createDataFrame(
        [(*row, None, None) for row in rows], DOCUMENT_SCHEMA
    ).withColumn("score", F.lit("clash"))
    scored_rows = collect_sorted_tuples(
        score_toxicity(edge_cases_df, model), "doc_id", "predicted", "score"
    )
    assert [row[:2] for row in scored_rows] == [
        (None, 1),
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 0),
        (3, 1),
    ]
    assert scored_rows[1][2] == scored_rows[2][2] and all(
        0 <= row[2] <= 1 for row in scored_rows
    )
    assert collect_sorted_tuples(
        drop_toxic(edge_cases_df, model), "doc_id", "score"
    ) == [(0, "clash"), (1, "clash"), (2, "clash"), (2, "clash")]
    assert score_toxicity(edge_cases_df.limit(0), model).isEmpty()


def test_model_trained_on_single_class_drops_no_documents(spark):
    documents_df = make_documents(spark, TEXTS[:3])
    assert (
        drop_toxic(
            documents_df,
            fit_toxicity(documents_df, spark.createDataFrame([(0, 1)], LABEL_SCHEMA)),
        ).count()
        == 3
    )


def test_toxicity_query_is_accurate_on_held_out_labels(spark, larger_sample_dir):
    scored_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(toxicity_scores(spark, larger_sample_dir))
    }
    assert len(scored_by_id) == len(read_raw_rows(larger_sample_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scored_by_id.items()
    )
    held_out_labels = [
        row
        for row in read_raw_rows(larger_sample_dir, "labels")
        if scored_by_id[row["doc_id"]]["held_out"]
    ]
    predictions_by_label = (
        [
            scored_by_id[row["doc_id"]]["predicted"]
            for row in held_out_labels
            if row["toxic"] == toxic
        ]
        for toxic in (0, 1)
    )
    positive_rates = [np.mean(predictions) for predictions in predictions_by_label]
    assert positive_rates[0] < 0.04 and positive_rates[1] > 0.6
