"""Toxicity scoring with a factorization machine over hashed terms.

The model learns pairwise term interactions as well as per-term weights. Unlike a linear model, it can score an
insult as toxic when it co-occurs with the mention of a group and as harmless alongside another word.
A text's terms are the hashes of its distinct words and their four-letter prefixes. Discriminative and frequent
terms get dedicated features; the rest are hashed into shared buckets so that any term can be part of an interaction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raillake.llm.batches import to_list_array, iter_chunks, distinct
from raillake.llm.factorization import FactorizationMachine, fit_factorization_machine
from raillake.llm.words import Vocabulary, hash_words
from raillake.operators.joins import union_all
from raillake.runtime import stage

TERM_BITS = 40
# Critical value of the G-test at p = 0.001.
CHI_SQUARED_THRESHOLD = 10.83
# Regularisation is stronger for terms that are common in clean texts or rare in toxic ones.
COMMON_PENALTY, RARE_PENALTY = 0.01, 0.0005
# Shared features contribute through interactions, which need large factors, so those penalties are scaled down.
# They are also numerous, so one that occurs in few toxic texts is probably noise and gets an extra penalty.
SHARED_PART, CHANCE_PENALTY = 0.3, 0.2
_TERM_MASK = (1 << TERM_BITS) - 1


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of hashed terms, and a factorization machine over those terms followed by the shared buckets."""

    terms: Vocabulary
    machine: FactorizationMachine

    def score(self, text: Column | str) -> Column:
        """Return the probability (0 to 1) that the text as a whole is toxic. Null is scored as empty text."""

        @F.arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [self._probabilities(chunk) for chunk in iter_chunks(texts)]
                )
            )

        return predict_toxicity(text)

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        row_ids, features = _encode_features(
            *_extract_terms(texts),
            self.terms,
            len(self.machine.weights) - len(self.terms),
        )
        return self.machine.probabilities(
            features, np.bincount(row_ids, minlength=len(texts))
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 20_000,
    max_discriminative: int = 8192,
    max_frequent: int = 256,
    rank: int = 8,
    seed: int = 0,
    shared_buckets: int = 16_384,
) -> ToxicityModel:
    """Train a model on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    At most ``rows_per_class`` documents per label are sampled by hash, and their terms are counted in Spark.
    Up to ``max_discriminative`` terms most associated with the label, plus the ``max_frequent`` most frequent
    terms, get dedicated features. All other terms are hashed into ``shared_buckets`` additional features.
    ``rank`` is the number of latent factors per feature; 0 gives a linear model.

    Rows with a null id or label are skipped, examples are deduplicated, and a document with conflicting labels
    is treated as toxic. If either class is missing, every text scores about 0. Other columns are ignored.
    """
    if shared_buckets < 1:
        raise ValueError("shared_buckets must be 1 at least.")
    examples = stage(
        _sample_training_examples(documents, labels, rows_per_class, seed),
        "toxicity-examples",
    )
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        fallback = FactorizationMachine(
            bias=np.array([-20.0]), weights=np.zeros(1), factors=np.zeros((0, 1))
        )
        return ToxicityModel(Vocabulary(np.zeros(0, np.int64)), fallback)

    vocab = Vocabulary(
        _select_terms(examples, class_counts, max_discriminative, max_frequent)
        .toArrow()["term"]
        .to_numpy()
    )

    @F.arrow_udf("array<int>")
    def encode_terms(term_lists: pa.Array) -> pa.Array:
        row_terms = (
            term_lists.value_parent_indices().to_numpy(),
            term_lists.flatten().to_numpy(),
        )
        row_ids, features = _encode_features(*row_terms, vocab, shared_buckets)
        return to_list_array(row_ids, features.astype(np.int32), len(term_lists))

    sample = examples.select(
        "toxic",
        encode_terms("terms").alias("features"),
        F.xxhash64("toxic", "terms").alias("draw"),
    )
    sample = sample.orderBy("draw").limit(2 * rows_per_class).toArrow()
    feature_lists = sample["features"].combine_chunks()
    targets = sample["toxic"].to_numpy()
    features = feature_lists.flatten().to_numpy()
    sizes = feature_lists.value_lengths().to_numpy()
    clean_counts, toxic_counts = (
        np.bincount(
            features[np.repeat(targets == label, sizes)],
            minlength=len(vocab) + shared_buckets,
        )
        for label in (0, 1)
    )
    penalties = COMMON_PENALTY * (clean_counts + 0.5) / class_counts[
        0
    ] + RARE_PENALTY / (toxic_counts + 1)
    shared = slice(len(vocab), None)
    penalties[shared] = (
        SHARED_PART * penalties[shared]
        + CHANCE_PENALTY / (toxic_counts[shared] + 1) ** 2
    )
    return ToxicityModel(
        vocab,
        fit_factorization_machine(features, sizes, targets, penalties, rank, seed),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` (1 if the score is at least ``threshold``) columns."""
    scored = documents.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, with their columns unchanged."""
    return documents.filter(model.score("text") < threshold)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, rows_per_class: int, seed: int
) -> DataFrame:
    @F.arrow_udf("array<bigint>")
    def hash_terms(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_list_array(
                    *_deduplicate_row_terms(*_extract_terms(chunk)), len(chunk)
                )
                for chunk in iter_chunks(texts)
            ]
        )

    doc_labels = (
        labels.filter("doc_id is not null")
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) as toxic"))
    )
    sampled_labels = union_all(
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"))
        .limit(rows_per_class)
        for label in (0, 1)
    )
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled.select("toxic", hash_terms("text").alias("terms")).distinct()


def _select_terms(
    examples: DataFrame,
    class_counts: dict[int, int],
    max_discriminative: int,
    max_frequent: int,
) -> DataFrame:
    """Select the terms that get dedicated features, with their toxic and clean document frequencies."""
    counts = examples.select("toxic", F.explode("terms").alias("term")).groupBy("term")
    counts = counts.agg(
        F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_clean")
    )
    doc_freq = F.col("in_toxic") + F.col("in_clean")
    num_examples = sum(class_counts.values())
    counts = stage(counts.filter(doc_freq > 1), "term-counts")
    g_stat = F.lit(0.0)
    for label, class_freq in enumerate([F.col("in_clean"), F.col("in_toxic")]):
        for observed, marginal in (
            (class_freq, doc_freq),
            (class_counts[label] - class_freq, num_examples - doc_freq),
        ):
            expected = marginal * (class_counts[label] / num_examples)
            g_stat += F.when(
                observed > 0, 2 * observed * F.log(observed / expected)
            ).otherwise(0)
    top_terms = (
        counts.filter(g_stat >= CHI_SQUARED_THRESHOLD)
        .orderBy(g_stat.desc(), "term")
        .limit(max_discriminative)
    )
    return top_terms.union(
        counts.orderBy(doc_freq.desc(), "term").limit(max_frequent)
    ).distinct()


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = hash_words(texts)
    return (
        np.tile(words.rows, 2),
        np.concatenate([words.hashes, words.stems]) & _TERM_MASK,
    )


def _encode_features(
    row_ids: np.ndarray, terms: np.ndarray, vocab: Vocabulary, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct feature ids: vocabulary indices, then hash buckets for out-of-vocabulary terms."""
    features = len(vocab) + terms % num_buckets
    known_positions, vocab_ids = vocab.find(terms)
    features[known_positions] = vocab_ids
    return _deduplicate_row_terms(row_ids, features)


def _deduplicate_row_terms(
    row_ids: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed_keys = distinct(row_ids << TERM_BITS | terms)
    return packed_keys >> TERM_BITS, packed_keys & _TERM_MASK
