"""Tests for benchmark decontamination, using brute-force references and injected benchmark items."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from raillake.llm import wand
from raillake.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_matches,
    split_items,
)
from raillake.llm.queries import benchmark_contamination
from tests.llm.support import DOCUMENT_SCHEMA, make_documents, generate_text
from tests.support import read_raw_rows, collect_sorted_tuples

SCHEMA = "item_id bigint, question string, answer string"
BENCHMARK_ITEMS = [
    (item_id, generate_text(f"q{item_id}", 20), generate_text(f"a{item_id}", 8))
    for item_id in range(20)
]
BENCHMARK_ITEMS += [
    (20, "What is the capital of Freedonia?", "Chicolini"),
    (21, generate_text("long", 300), None),
]


@pytest.mark.parametrize("threshold", [1, 120, 300, 10_000])
def test_wand_matches_exhaustive_scoring(threshold, monkeypatch):
    monkeypatch.setattr(wand, "CURSORS_AT_ONCE", 500)
    rng = np.random.default_rng(threshold)
    impacts = rng.integers(1, 100, (40, 75)) * (
        rng.random((40, 75)) < 0.8 / np.arange(1, 41)[:, None] ** 0.7
    )
    impacts[:, 0] += 1
    query_terms = rng.random((60, 40)) < rng.random((60, 1)) * 0.6
    hits = wand.BlockMaxIndex(*np.nonzero(impacts), impacts[impacts > 0]).search(
        *np.nonzero(query_terms), threshold
    )
    scores = query_terms @ impacts
    assert sorted(map(tuple, hits.T)) == [
        (*index, scores[index]) for index in zip(*np.nonzero(scores >= threshold))
    ]


def test_finds_items_regardless_of_formatting_and_sharding(spark):
    def pad_with_filler(text):
        return f"{generate_text(text, 45)} {text} {generate_text(text[::-1], 45)}"

    _, questions, answers = zip(*BENCHMARK_ITEMS)
    edited_words = questions[2].split()
    edited_words[10] = "changed"
    texts = [
        pad_with_filler(f"{questions[0]} {answers[0]}"),
        pad_with_filler(
            f"Q: {questions[1].upper().replace(' ', ',  ')}?\n\nA: {answers[1]}."
        ),
        pad_with_filler(f"{' '.join(edited_words)} {answers[2]}"),
        pad_with_filler(questions[3]),
        pad_with_filler(answers[4]),
        pad_with_filler(" ".join(reversed(f"{questions[5]} {answers[5]}".split()))),
        pad_with_filler("what is the capital of freedonia - chicolini"),
        pad_with_filler("What is the capital of Freedonia? Nobody knows."),
        f"{generate_text(0, 200_000)} {questions[21]}",
        pad_with_filler(" ".join(questions[21].split()[100:175])),
    ]
    items = spark.createDataFrame(
        [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0], (22, None, None), (23, "the", "")],
        SCHEMA,
    )
    matches = collect_sorted_tuples(find_matches(make_documents(spark, texts), items))
    assert [
        (doc_id, item_id, question_coverage, answer_coverage)
        for doc_id, item_id, _, question_coverage, answer_coverage in matches
    ] == [
        (0, 0, 1, 1),
        (1, 1, 1, 1),
        (2, 2, 0.95, 1),
        (3, 3, 1, 0),
        (6, 20, 1, 1),
        (8, 21, 1, 1),
        (9, 21, 0.25, 1),
    ]
    assert (
        collect_sorted_tuples(
            find_matches(make_documents(spark, texts), items, shard_words=400)
        )
        == matches
    )


def test_bm25_is_normalised_by_item_self_score(spark):
    entries = [
        Counter(re.findall(r"\w+", f"{question} {answer}".lower()))
        for _, question, answer in BENCHMARK_ITEMS[:21]
    ]
    mean_length = sum(entry.total() for entry in entries) / len(entries)

    def bm25(query, entry):
        doc_freq = {term: sum(term in other for other in entries) for term in query}
        length_norm = 1.2 * (0.25 + 0.75 * entry.total() / mean_length)
        idf = {
            term: math.log(1 + (len(entries) - n + 0.5) / (n + 0.5))
            for term, n in doc_freq.items()
        }
        return sum(
            idf[term] * entry[term] * 2.2 / (entry[term] + length_norm) for term in idf
        )

    actual = find_matches(
        make_documents(spark, [BENCHMARK_ITEMS[3][1]]),
        spark.createDataFrame(BENCHMARK_ITEMS[:21], SCHEMA),
    ).first()
    assert actual.bm25 == pytest.approx(
        bm25(BENCHMARK_ITEMS[3][1].split(), entries[3]) / bm25(entries[3], entries[3]),
        abs=1e-4,
    )


def test_reports_on_edge_case_rows_and_keeps_uncontaminated_rows(spark):
    leaked_text = generate_text("leak", 16)
    items = split_items(
        spark.createDataFrame(
            [(None, leaked_text), (1, None), (2, " ")], "item_id bigint, text string"
        )
    )
    assert collect_sorted_tuples(items)[0] == (
        None,
        " ".join(leaked_text.split()[:12]),
        " ".join(leaked_text.split()[12:]),
    )
    rows = [
        (None, leaked_text),
        (0, None),
        (1, ""),
        (2, leaked_text),
        (2, leaked_text),
        (3, generate_text(3)),
    ]
    documents = spark.createDataFrame(
        [(*row, None, None) for row in rows], DOCUMENT_SCHEMA
    ).withColumn("item_id", F.lit("clash"))
    assert collect_sorted_tuples(
        contamination_report(documents, items), "doc_id", "contaminated"
    ) == [(doc_id, text == leaked_text) for doc_id, text in rows]
    assert collect_sorted_tuples(
        drop_contaminated(documents, items), "doc_id", "item_id"
    ) == [(0, "clash"), (1, "clash"), (3, "clash")]
    assert (
        drop_contaminated(documents, items.limit(0)).count() == 6
        and contamination_report(documents.limit(0), items).isEmpty()
    )


def test_query_finds_documents_containing_benchmark_items(spark, larger_sample_dir):
    def read_normalised_texts(table, id_column):
        rows = read_raw_rows(larger_sample_dir, table)
        return {
            row[id_column]: " ".join(
                ["", *re.findall(r"\w+", row["text"].casefold()), ""]
            )
            for row in rows
        }

    items = sorted(read_normalised_texts("benchmark", "item_id").items())
    texts = read_normalised_texts("documents", "doc_id")
    expected = {
        doc_id: [item_id for item_id, item_text in items if item_text in text]
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            collect_sorted_tuples(
                benchmark_contamination(spark, larger_sample_dir), "doc_id", "item_ids"
            )
        )
        == expected
    )


def test_finds_spans_of_at_least_13_words_at_every_item_offset(spark):
    words = [f"word{position}" for position in range(60)]
    items = split_items(
        spark.createDataFrame([(0, " ".join(words))], "item_id bigint, text string")
    )
    spans = [
        range(start, start + size)
        for size in range(12, 26)
        for start in range(61 - size)
    ]
    excerpts = [" ".join(words[position] for position in span) for span in spans]
    texts = [
        f"{generate_text(doc_id, doc_id % 70)} {excerpt} {generate_text(excerpt, 20)}"
        for doc_id, excerpt in enumerate(excerpts)
    ]
    scores = dict(
        collect_sorted_tuples(
            find_matches(make_documents(spark, texts), items), "doc_id", "bm25"
        )
    )
    assert list(scores) == [
        doc_id for doc_id, span in enumerate(spans) if len(span) >= 13
    ]
    # The item is indexed as two entries of 30 equally weighted words.
    expected_scores = {
        doc_id: max(Counter(position // 30 for position in spans[doc_id]).values()) / 30
        for doc_id in scores
    }
    assert scores == pytest.approx(expected_scores, abs=1e-4)


def test_find_matches_agrees_with_brute_force(spark):
    rng = np.random.default_rng(0)
    items = [
        generate_text(size, size).split() for size in (4, 7, 12, 16, 24, 40, 90)
    ] + [["ha", "ho"] * 9 + generate_text(1).split()]

    def sample_fragments_with_gaps(item):
        fragments = (
            item[start : start + rng.integers(4, 10)]
            for start in rng.integers(0, len(item), 6)
        )
        return [
            word
            for fragment in fragments
            for word in [*fragment, *["gap"] * rng.choice([1, 70])]
        ]

    def is_match(text, item):
        text_ngrams = {tuple(text[start : start + 4]) for start in range(len(text) - 3)}
        match_starts = [
            start
            for start in range(len(item) - 3)
            if tuple(item[start : start + 4]) in text_ngrams
        ]
        coverage_mask = "".join(
            "x" if any(0 <= position - start < 4 for start in match_starts) else " "
            for position in range(len(item))
        )
        question_length = math.ceil(0.75 * len(item))
        return "x" * 13 in coverage_mask or all(
            2 * part.count("x") >= len(part)
            for part in (
                coverage_mask[:question_length],
                coverage_mask[question_length:],
            )
        )

    texts = [sample_fragments_with_gaps(item) for item in items * 30]
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if is_match(text, item)
    ]
    benchmark = split_items(
        make_documents(spark, map(" ".join, items)).withColumnRenamed(
            "doc_id", "item_id"
        )
    )
    assert 50 < len(expected) < len(texts)
    assert (
        collect_sorted_tuples(
            find_matches(make_documents(spark, map(" ".join, texts)), benchmark),
            "doc_id",
            "item_id",
        )
        == expected
    )
