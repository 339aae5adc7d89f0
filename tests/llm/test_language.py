"""Tests for trigram profiles against their definition and for held-out language identification accuracy."""

import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from raillake.llm.language import (
    Profiler,
    fit_language_model,
    identify_languages,
    filter_known_languages,
)
from raillake.llm.queries import document_languages
from tests.llm.support import DOCUMENT_SCHEMA, SYLLABLES, make_documents, generate_text
from tests.support import read_raw_rows, collect_dicts, collect_sorted_tuples


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (doc_id, generate_text(doc_id, lang=lang), lang, None)
        for lang in SYLLABLES
        for doc_id in range(20)
    ]
    rows += [(0, None, "en", None), (0, "12", "xx", None), (0, "words", None, None)]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def test_profile_is_sum_of_bound_and_rotated_letter_vectors():
    profiler = Profiler(dimensions=128)
    texts = ["Ab, ab ab!", "", "é", "3 Жук-ab", None, "?!"]

    def encode_letter(character):
        return 1 - 2 * profiler.letter_bits(np.array([ord(character)]))[0].astype(int)

    for text, actual in zip(
        texts, profiler.profiles(pa.array(texts), np.arange(len(texts)))
    ):
        normalised = " " + "".join(
            f"{word} " for word in re.findall(r"[^\W\d]+", (text or "").lower())
        )
        expected = np.zeros(128)
        for (a, b, c), count in Counter(
            zip(normalised, normalised[1:], normalised[2:])
        ).items():
            expected += (
                count.bit_length()
                * np.roll(encode_letter(a), 2)
                * np.roll(encode_letter(b), 1)
                * encode_letter(c)
            )
        assert actual.tolist() == expected.tolist()


def test_prototypes_are_independent_of_partitioning(training):
    coalesced_model = fit_language_model(training.coalesce(1))
    repartitioned_model = fit_language_model(training.repartition(5))
    assert (
        coalesced_model.languages == repartitioned_model.languages == ["de", "en", "ru"]
        and (coalesced_model.prototypes == repartitioned_model.prototypes).all()
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(training, max_languages=2)


def test_classifies_edge_case_rows_and_rejects_unknown_scripts(spark, training):
    model = fit_language_model(training)
    mostly_russian = f"{generate_text(1, 5)} {generate_text(2, 300_000, 'ru')}"
    texts = [
        None,
        "",
        "12 + 3 ™",
        generate_text(50, 4, "de").upper(),
        mostly_russian,
        "日本語の文章です",
    ]
    texts.append(
        "".join(random.Random(0).choices(f"{string.ascii_lowercase} ", k=20_000))
    )
    documents = make_documents(spark, texts, lang=None).withColumn(
        "score", F.lit("clash")
    )
    predictions = collect_sorted_tuples(
        identify_languages(documents.union(documents.filter("doc_id = 3")), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert (
        predictions[:3] == [(0, "und", 0), (1, "und", 0), (2, "und", 0)]
        and predictions[3] == predictions[4]
    )
    assert [row[1] for row in predictions[4:6]] == ["de", "ru"] and predictions[6][
        1
    ] in model.languages
    assert collect_sorted_tuples(
        filter_known_languages(documents, model), "doc_id", "score"
    ) == [(3, "clash"), (4, "clash")]


def test_keeps_short_texts_and_languages_with_large_alphabets(spark, training):
    # Build a synthetic language of two-character words from a 3,000-character alphabet.
    rng = random.Random(0)
    words = [
        "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(2)) for _ in range(150)
    ]
    cjk_texts = ["".join(rng.choices(words, k=400)) for _ in range(600)]
    model = fit_language_model(
        training.union(make_documents(spark, cjk_texts[1:], lang="zh"))
    )
    documents = make_documents(spark, [cjk_texts[0], "the", "und ich"], lang=None)
    predictions = collect_sorted_tuples(
        identify_languages(documents, model), "doc_id", "lang_pred", "score"
    )
    assert [row[1] for row in predictions] == ["zh", "en", "de"] and predictions[0][
        2
    ] < 0.25
    assert filter_known_languages(documents, model).count() == 3


def test_untrained_model_predicts_undetermined_and_keeps_all_rows(spark):
    model = fit_language_model(make_documents(spark, []))
    documents = make_documents(spark, ["some words"])
    assert collect_sorted_tuples(
        identify_languages(documents, model), "lang_pred", "score"
    ) == [("und", 0)]
    assert (
        filter_known_languages(documents, model).count() == 1
        and identify_languages(documents.limit(0), model).isEmpty()
    )


def test_query_is_accurate_on_held_out_documents(spark, larger_sample_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_raw_rows(larger_sample_dir, "documents")
    }
    predictions = collect_dicts(document_languages(spark, larger_sample_dir))
    assert len(predictions) == len(labels) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        > 0.97
    )
