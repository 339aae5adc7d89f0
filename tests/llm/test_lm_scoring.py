"""Tests for the context-mixing probability model and for the unigram baseline against its formula."""

import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from raillake.llm import lm_scoring, mixer
from raillake.llm.lm_scoring import fit_mixing_model, fit_models, score_texts
from raillake.llm.queries import language_model_scores
from raillake.llm.unigrams import fit_unigrams
from tests.llm.support import DOCUMENT_SCHEMA, make_documents, generate_text
from tests.support import read_raw_rows, collect_dicts, collect_sorted_tuples

TABLE_BITS = 14
TRAINING_TEXTS = [generate_text(seed, 200) for seed in range(60)]


def compute_counts(encoded_texts):
    counts = np.zeros(mixer.slot_count(TABLE_BITS), np.float32)
    mixer.count(mixer.Blocks.of(encoded_texts), counts, TABLE_BITS)
    return counts


@pytest.fixture(scope="module")
def predictors():
    return mixer.Predictors.of(
        compute_counts([f"{text} \n".encode() for text in TRAINING_TEXTS]), TABLE_BITS
    )


def compute_code_lengths(predictors, *texts):
    blocks = mixer.Blocks.of(list(texts))
    return mixer.code(
        blocks, blocks.per_text, predictors, mixer.MixerState.untrained()
    )[0]


def reference_base_model(training_texts):
    def tokenise(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in training_texts for token in tokenise(text))
    total = counts.total()

    def compute_metrics(text):
        score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokenise(text)
        )
        return (
            len(tokenise(text)),
            sum(token in counts for token in tokenise(text)),
            total,
            pytest.approx(score, rel=1e-9),
        )

    return compute_metrics


@pytest.mark.parametrize("length", [0, 255, 256, 700])
def test_next_byte_probabilities_sum_to_one(predictors, length):
    prefix = generate_text(100, 200).encode()[:length]
    prefix_bits, *extended_bits = compute_code_lengths(
        predictors, prefix, *(prefix + bytes([value]) for value in range(256))
    )
    assert sum(2 ** (prefix_bits - bits) for bits in extended_bits) == pytest.approx(
        1, abs=2e-3
    )


def test_code_length_is_independent_of_other_texts_in_batch(predictors):
    texts = [
        generate_text(seed, num_words).encode()
        for seed, num_words in ((101, 30), (102, 900), (103, 200))
    ]
    assert compute_code_lengths(predictors, *texts) == pytest.approx(
        [compute_code_lengths(predictors, text)[0] for text in texts], rel=1e-5
    )


def test_mixer_adapts_within_text(predictors):
    russian_text = f"{generate_text(104, 100, 'ru')} ".encode()
    bits_1x, bits_9x, bits_10x = compute_code_lengths(
        predictors, russian_text, russian_text * 9, russian_text * 10
    )
    assert bits_10x - bits_9x < 0.9 * bits_1x


def test_counts_are_summed_across_partitions(spark, predictors):
    model = fit_mixing_model(
        make_documents(spark, [text.upper() for text in TRAINING_TEXTS]).repartition(5),
        TABLE_BITS,
    )
    assert (model.predictors.value[0] == predictors.odds).all()


def test_small_partitions_share_count_tables(spark, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    table_allocations = spark.sparkContext.accumulator(0)
    documents = (
        make_documents(spark, TRAINING_TEXTS)
        .repartition(3 * num_cores)
        .localCheckpoint()
    )
    monkeypatch.setattr(
        lm_scoring,
        "slot_count",
        lambda bits: table_allocations.add(1) or mixer.slot_count(bits),
    )
    pages = lm_scoring._count_contexts(
        documents, sum(map(len, TRAINING_TEXTS)), TABLE_BITS
    )
    expected = compute_counts(
        [f"{text} \n".encode() for text in TRAINING_TEXTS]
    ).reshape(-1, lm_scoring.PAGE_SLOTS)
    assert table_allocations.value == num_cores
    assert all(
        (pages.get(page_index, 0) == page).all()
        for page_index, page in enumerate(expected)
    )


def test_adapt_and_code_produce_same_state(predictors):
    blocks = mixer.Blocks.of(
        [
            generate_text(seed, num_words).encode()
            for seed, num_words in ((101, 30), (102, 900))
        ]
    )
    args = blocks, blocks.per_text, predictors, mixer.MixerState.untrained()
    assert all(map(np.array_equal, mixer.adapt(*args), mixer.code(*args)[1]))


def test_measure_normalises_ascii_whitespace_and_case(spark):
    model = fit_mixing_model(
        make_documents(spark, TRAINING_TEXTS[:5]).coalesce(1), TABLE_BITS
    )
    documents = make_documents(
        spark,
        [
            "the é and\xa0on",
            f" \t\nTHE\v\f\ré{' ' * 37}And\xa0on\n\n",
            "the É and\xa0on",
        ],
    )
    measured = documents.select("doc_id", model.measure("text").alias("code")).select(
        "doc_id", "code.*"
    )
    baseline, ascii_variant, non_ascii_variant = (
        row[1:] for row in collect_sorted_tuples(measured, "doc_id", "bits", "bytes")
    )
    assert ascii_variant == pytest.approx(baseline) != non_ascii_variant
    assert baseline[1] == len("the é and\xa0on \n".encode())


def test_shuffle_preserves_large_counts(spark):
    texts = [TRAINING_TEXTS[0], "a " * 300 + "b", "c" * 70_000 + "d"]
    model = fit_mixing_model(make_documents(spark, texts), TABLE_BITS)
    expected = mixer.Predictors.of(
        compute_counts([f"{text} \n".encode() for text in texts]), TABLE_BITS
    )
    assert (model.predictors.value[0] == expected.odds).all()


def test_fit_does_not_allocate_full_count_table_on_driver(spark):
    tracemalloc.start()
    try:
        model = fit_mixing_model(make_documents(spark, TRAINING_TEXTS).coalesce(1), 20)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    counts = np.zeros(mixer.slot_count(20), np.float32)
    mixer.count(
        mixer.Blocks.of([f"{text} \n".encode() for text in TRAINING_TEXTS]), counts, 20
    )
    assert peak_bytes < counts.nbytes
    assert all(
        map(np.array_equal, model.predictors.value, mixer.Predictors.of(counts, 20))
    )


def test_tables_grow_with_corpus_up_to_limit_and_improve_predictions(
    spark, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "MIN_TABLE_BITS", 12)
    monkeypatch.setattr(lm_scoring, "TOKENS_PER_BUCKET", 1)
    cases = [
        (TRAINING_TEXTS[:2], 20),
        (TRAINING_TEXTS * 3, 13),
        (TRAINING_TEXTS * 3, 20),
    ]
    models = [
        fit_models(make_documents(spark, texts).coalesce(1), max_table_bits)[0]
        for texts, max_table_bits in cases
    ]
    small, capped, large = (
        mixer.Predictors(*model.predictors.value) for model in models
    )
    assert (small.table_bits, capped.table_bits, large.table_bits) == (12, 13, 15)
    unseen_text = generate_text(106, 300).encode()
    assert compute_code_lengths(large, unseen_text) < compute_code_lengths(
        capped, unseen_text
    )


def test_tables_grow_with_vocabulary_of_small_corpus(spark):
    texts = [
        " ".join(f"w{word_id}" for word_id in range(start, 60_000, 20))
        for start in range(20)
    ]
    model, _ = fit_models(make_documents(spark, texts).coalesce(1))
    assert (
        mixer.Predictors(*model.predictors.value).table_bits > lm_scoring.MIN_TABLE_BITS
    )


def test_initial_state_is_learned_from_long_texts_regardless_of_partitioning(spark):
    documents = make_documents(
        spark, [generate_text(seed, 25_000) for seed in range(6)]
    )
    first_state, second_state = (
        fit_mixing_model(documents.repartition(num_partitions), TABLE_BITS).start
        for num_partitions in (1, 3)
    )
    assert not np.allclose(first_state.weights, mixer.MixerState.untrained().weights)
    assert all(map(np.allclose, first_state, second_state))


def test_initial_state_is_trained_on_each_distinct_text_once(spark, predictors):
    texts = [generate_text(seed, 10) for seed in range(500)]
    documents_with_duplicates = make_documents(spark, texts + texts[:1] * 500)
    broadcast_predictors = spark.sparkContext.broadcast(tuple(predictors))
    assert lm_scoring._compute_weighted_state_sums(
        documents_with_duplicates, 1 << 24, broadcast_predictors
    )[0] == sum(len(text) + 2 for text in texts)


def test_mixer_state_carries_across_chunks_of_long_text(spark, predictors):
    texts = [generate_text(107, 40_000, "ru"), f"a {'я' * 100_000}", generate_text(108)]
    model = lm_scoring.MixingModel(
        spark.sparkContext.broadcast(tuple(predictors)), mixer.MixerState.untrained()
    )
    measured = (
        make_documents(spark, texts)
        .coalesce(1)
        .select("doc_id", model.measure("text")["bits"].alias("bits"))
    )
    unchunked_bits = compute_code_lengths(
        predictors, *(f"{text} \n".encode() for text in texts)
    )
    assert [bits for _, bits in collect_sorted_tuples(measured)] == pytest.approx(
        unchunked_bits, rel=2e-3
    )


def test_scores_edge_case_rows_and_looks_up_rare_tokens(spark):
    training_texts = [*TRAINING_TEXTS, None, "É\xa0x " + "y" * 100]
    typical_text = generate_text(105, 100)
    scrambled_text = "".join(random.Random(0).sample(typical_text, len(typical_text)))
    rows = [
        (None, typical_text),
        (0, None),
        (1, " \v"),
        (2, scrambled_text),
        (3, "É\xa0X é\xa0x\t" + "Y" * 100),
    ]
    rows += [(4, typical_text), (4, typical_text), (5, " ".join([typical_text] * 2000))]
    documents = spark.createDataFrame(
        [(*row, None, None) for row in rows], DOCUMENT_SCHEMA
    ).withColumn("row", F.lit("clash"))
    corpus = make_documents(spark, training_texts)
    scored_documents = score_texts(
        documents,
        fit_mixing_model(corpus, TABLE_BITS),
        fit_unigrams(corpus, max_frequent=200),
    )
    actual = collect_sorted_tuples(
        scored_documents,
        "doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )
    assert [row[:5] for row in actual] == [
        (doc_id, *reference_base_model(training_texts)(text)) for doc_id, text in rows
    ]
    scores, bits_per_byte = (
        {row[0]: row[column] for row in actual} for column in (5, 6)
    )
    assert scores[0] == scores[1] < 0 and scores[None] == pytest.approx(scores[4])
    assert scores[4] == pytest.approx(
        -bits_per_byte[4] * (len(typical_text) + 2) * math.log10(2)
    )
    assert (
        bits_per_byte[4] < 2.5 < 5 < bits_per_byte[2]
        and 1000 < scores[5] / scores[4] < 2000
    )


def test_untrained_model_encodes_first_byte_in_eight_bits(spark):
    empty_corpus = make_documents(spark, [])
    models = fit_mixing_model(empty_corpus, TABLE_BITS), fit_unigrams(empty_corpus)
    scores = score_texts(make_documents(spark, ["a"]), *models)
    assert collect_sorted_tuples(scores, "n_known", "base_score", "bits_per_byte") == [
        (0, 0, 8)
    ]
    assert score_texts(empty_corpus, *models).isEmpty()


def test_query_fits_on_training_fold_only(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_raw_rows(sample_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    base_model = reference_base_model(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids]
    )
    actual = collect_dicts(language_model_scores(spark, sample_dir))
    expected = [
        (doc_id, doc_id in held_out_ids, *base_model(texts[doc_id]))
        for doc_id in sorted(texts)
    ]
    assert sorted(tuple(row.values())[:6] for row in actual) == expected
    assert np.median([row["bits_per_byte"] for row in actual if row["held_out"]]) < 2.6
