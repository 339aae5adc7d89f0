"""Detect training documents that contain benchmark items.

Items are split into entries of a BM25 index. Each document passage queries the index with block-max WAND for
all entries above a threshold, and each candidate item is verified by the document's overlap with its question
and its answer. A partial copy can score below any useful threshold, so the whole document also queries an
index of the items' word n-grams, which retrieves every item that verification could accept.
Words are sequences of letters and digits, so matching ignores case, punctuation and layout.
The indexes are shipped to the tasks, so document texts are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raillake.llm.batches import (
    to_list_array,
    iter_chunks,
    distinct,
    find_run_starts,
    runs,
    splitmix64,
    expand_ranges,
)
from raillake.llm.wand import BlockMaxIndex
from raillake.llm.words import Vocabulary, Words, hash_words
from raillake.operators.joins import lookup, union_all
from raillake.runtime import stage

# The score of an entry against its own words. Impacts are quantised to integers on this scale.
FULL_SCORE = 1 << 20
VERIFY_BATCH_WORDS = 1 << 18
_MATCH_METRICS = ("bm25", "question_overlap", "answer_overlap")
_MATCH_SCHEMA = ", ".join(
    ["doc_id bigint", "item_id bigint", *(f"{name} double" for name in _MATCH_METRICS)]
)


@dataclass(frozen=True)
class MatchConfig:
    """Retrieval and verification settings for matching documents to benchmark items.

    Entries have at most ``entry_words`` words. Passages have twice as many and overlap by half, so a copied
    entry always lies within one. An entry is retrieved if its BM25 score, with ``k1`` and ``b``, is at least
    ``min_bm25`` times its self-match score. An item's word is matched if it lies in an n-gram of ``run_words``
    words that also occurs in the document. The document matches if ``min_overlap`` of both the question's and the
    answer's words are matched, or any ``telling_stretch`` consecutive words, which is unlikely to be chance.
    An item that shares enough n-grams with a document to match is retrieved regardless of its BM25 scores.
    """

    entry_words: int = 32
    k1: float = 1.2
    b: float = 0.75
    min_bm25: float = 0.5
    run_words: int = 4
    min_overlap: float = 0.5
    telling_stretch: int = 13


def split_items(benchmark: DataFrame, answer_fraction: float = 0.25) -> DataFrame:
    """Split each item's ``text`` into a completion task: a ``question`` prefix and an ``answer`` suffix."""
    words = F.regexp_extract_all("text", F.lit(r"\S+"), 0)
    question_length = F.ceil(F.size(words) * (1 - answer_fraction)).cast("int")
    return benchmark.select(
        "item_id",
        F.array_join(F.slice(words, 1, question_length), " ").alias("question"),
        F.array_join(F.slice(words, question_length + 1, F.size(words)), " ").alias(
            "answer"
        ),
    )


def find_matches(
    documents: DataFrame,
    items: DataFrame,
    matching: MatchConfig = MatchConfig(),
    shard_words: int = 1_000_000,
) -> DataFrame:
    """Match ``documents`` (``doc_id``, ``text``) against ``items`` (``item_id``, ``question``, ``answer``).

    Each match has both ids, the best relative ``bm25`` score, ``question_overlap`` and ``answer_overlap``.
    Null texts are treated as empty, and an empty question or answer has overlap 1. Items shorter than one n-gram
    never match. Items are deduplicated; documents are not. Null ids are preserved and other columns are ignored.

    Items are hashed into shards of about ``shard_words`` words, and the documents are scanned once per shard.
    This bounds the index size per task. Term statistics cover all items, so sharding does not affect the result.
    """
    tokenized = stage(
        _tokenize_items(items).filter(F.size("words") >= matching.run_words),
        "benchmark-items",
    )
    entry_counts = F.ceil(F.size("words") / matching.entry_words)
    num_words, num_entries = tokenized.agg(
        F.sum(F.size("words")), F.sum(entry_counts)
    ).first()
    if not num_words:
        return documents.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    postings = stage(
        _build_postings(
            tokenized.withColumn("entries", entry_counts),
            num_words,
            num_entries,
            matching,
        ),
        "postings",
    )

    matches = []
    num_shards = math.ceil(num_words / shard_words)
    for shard in range(num_shards):
        tables = (
            df.filter(F.pmod(F.xxhash64("item"), F.lit(num_shards)) == shard).toArrow()
            for df in (tokenized, postings)
        )
        if len(shard_items := next(tables)):
            search = _Shard(shard_items, next(tables), matching).search
            matches.append(
                stage(
                    documents.selectExpr("bigint(doc_id)", "text").mapInArrow(
                        search, _MATCH_SCHEMA
                    ),
                    "matches",
                )
            )
    return union_all(matches)


def contamination_report(
    documents: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Report, for each document row, whether its ``doc_id`` is ``contaminated`` and by which ``item_ids``.

    Includes the maximum of each :func:`find_matches` metric, or 0 for clean documents. Rows with the same id,
    including null, get the same result.
    """
    summary = find_matches(documents, items, matching).groupBy(
        F.array("doc_id").alias("key")
    )
    max_metrics = [F.max(name).alias(name) for name in _MATCH_METRICS]
    summary = summary.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"), *max_metrics
    )
    return lookup(
        documents.selectExpr("doc_id", "array(bigint(doc_id)) as key"), summary, ["key"]
    ).selectExpr(
        "doc_id",
        "item_ids is not null as contaminated",
        "coalesce(item_ids, array()) as item_ids",
        *(f"coalesce({name}, 0) as {name}" for name in _MATCH_METRICS),
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that :func:`contamination_report` would flag, leaving the rest unchanged."""
    matched_ids = stage(
        find_matches(documents, items, matching).select("doc_id").distinct(),
        "contaminated",
    )
    return documents.join(
        matched_ids, documents["doc_id"].eqNullSafe(matched_ids["doc_id"]), "left_anti"
    )


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Return a surrogate key, the word hashes and the question's word count for each distinct item."""

    @F.arrow_udf("array<bigint>")
    def tokenize(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_list_array(*hash_words(chunk)[:2], len(chunk))
                for chunk in iter_chunks(texts)
            ]
        )

    hashed = items.selectExpr("bigint(item_id)", "question", "answer").distinct()
    hashed = hashed.withColumns(
        {column: tokenize(column) for column in ("question", "answer")}
    )
    keyed = hashed.withColumn("item", F.monotonically_increasing_id())
    return keyed.selectExpr(
        "item",
        "item_id",
        "concat(question, answer) as words",
        "size(question) as asked",
    )


def _build_postings(
    tokenized: DataFrame, num_words: int, num_entries: int, matching: MatchConfig
) -> DataFrame:
    """Compute the BM25 ``weight`` of each ``term`` in each ``part`` of each ``item``."""
    tokens = tokenized.selectExpr(
        "item", "size(words) as length", "entries", "posexplode(words) as (place, term)"
    )
    entry_terms = tokens.selectExpr(
        "item",
        "place * entries div length as part",
        "length / entries as length",
        "term",
    )
    term_freqs = entry_terms.groupBy(entry_terms.columns).count()
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("holding"))
    idf = F.log1p((num_entries - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    length_norm = matching.k1 * (
        1 - matching.b + matching.b * F.col("length") * num_entries / num_words
    )
    weight = idf * F.col("count") * (matching.k1 + 1) / (F.col("count") + length_norm)
    return lookup(term_freqs, doc_freqs, ["term"]).select(
        "item", "part", "term", weight.alias("weight")
    )


class _Shard:
    """An in-memory shard of benchmark items: BM25 and n-gram indexes, plus n-gram hashes for verification."""

    def __init__(self, items: pa.Table, postings: pa.Table, matching: MatchConfig):
        items = items.sort_by("item")
        postings = postings.sort_by(
            [(name, "ascending") for name in ("item", "part", "term")]
        )
        words = items["words"].combine_chunks()
        self.matching = matching
        self.ids = items["item_id"].combine_chunks()
        self.asked = items["asked"].to_numpy()
        self.lengths = words.value_lengths().to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        item_of_word = words.value_parent_indices().to_numpy()
        self.runs = _hash_ngrams(
            words.flatten().to_numpy(), item_of_word, matching.run_words, beyond=1
        )

        item = np.searchsorted(items["item"].to_numpy(), postings["item"].to_numpy())
        _, offsets, entries = np.unique(
            item << 32 | postings["part"].to_numpy(),
            return_index=True,
            return_inverse=True,
        )
        weights = postings["weight"].to_numpy()
        terms = postings["term"].to_numpy()
        impacts = np.ceil(
            FULL_SCORE * weights / np.bincount(entries, weights)[entries]
        ).astype(np.int64)
        self.item_of_entry = item[offsets]
        self.terms = Vocabulary(terms)
        self.posted = self.terms.find(terms)[1]
        self.impacts = impacts
        self.entry_starts = np.append(offsets, len(terms))
        self.index = BlockMaxIndex(self.posted, entries, impacts)
        self.run_terms, self.run_index = self._index_runs(item_of_word)

    def _index_runs(self, item_of_word: np.ndarray) -> tuple[Vocabulary, BlockMaxIndex]:
        """Index items by n-gram, scaling impacts so that the fewest n-grams that can match reach the full score."""
        config = self.matching
        positions = expand_ranges(self.starts, self.lengths - config.run_words + 1)
        terms = Vocabulary(self.runs[positions])
        pairs, counts = np.unique(
            terms.find(self.runs[positions])[1] << 32 | item_of_word[positions],
            return_counts=True,
        )
        min_words = np.minimum(
            np.floor(config.min_overlap * self.lengths), config.telling_stretch
        )
        min_ngrams = np.ceil(min_words / config.run_words).clip(1)
        impacts = np.ceil(FULL_SCORE * counts / min_ngrams[pairs & 0xFFFFFFFF]).astype(
            np.int64
        )
        return terms, BlockMaxIndex(pairs >> 32, pairs & 0xFFFFFFFF, impacts)

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield verified matches for batches of ``doc_id`` and ``text``."""
        for batch in batches:
            offset = 0
            for texts in iter_chunks(batch["text"]):
                words = hash_words(texts)
                yield from self._verify(
                    batch["doc_id"][offset:], words, *self._retrieve(words)
                )
                offset += len(texts)

    def _passages(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage and term ids of each distinct pair, and the end offset of each text's passages."""
        word_counts = np.bincount(words.rows)
        passage_counts = -(-word_counts // self.matching.entry_words)
        positions, terms = self.terms.find(words.hashes)
        rows = words.rows[positions]
        stride_index = (
            positions - (np.cumsum(word_counts) - word_counts)[rows]
        ) // self.matching.entry_words
        # Passages overlap by half: a word is in the one starting at its stride and the text's previous one, if any.
        pairs = (
            (np.cumsum(passage_counts) - passage_counts)[rows] + stride_index
        ) << 32 | terms
        pairs = distinct(np.concatenate([pairs, pairs[stride_index > 0] - (1 << 32)]))
        return pairs >> 32, pairs & 0xFFFFFFFF, np.cumsum(passage_counts)

    def _retrieve(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidate (text, item) pairs with their best entry score, or 0 if retrieved only by n-grams."""
        passages, terms, ends = self._passages(words)
        threshold = max(1, math.floor(self.matching.min_bm25 * FULL_SCORE))
        passages, entries, scores = self.index.search(passages, terms, threshold)
        pairs = (
            np.searchsorted(ends, passages, side="right") << 32
            | self.item_of_entry[entries]
        )

        positions, terms = self.run_terms.find(
            _hash_ngrams(words.hashes, words.rows, self.matching.run_words, beyond=0)
        )
        query_pairs = distinct(words.rows[positions] << 32 | terms)
        rows, items, _ = self.run_index.search(
            query_pairs >> 32, query_pairs & 0xFFFFFFFF, FULL_SCORE
        )

        pairs = np.append(pairs, rows << 32 | items)
        scores = np.append(scores, np.zeros_like(rows))
        order = np.lexsort((-scores, pairs))
        best = order[find_run_starts(pairs[order])]
        return (
            pairs[best] >> 32,
            pairs[best] & 0xFFFFFFFF,
            np.minimum(scores[best] / FULL_SCORE, 1),
        )

    def _best_score(self, words: Words, row: int, item: int) -> float:
        """Return the best score of any of the item's entries in any passage of the text, with no threshold."""
        text_slice = slice(*np.searchsorted(words.rows, [row, row + 1]))
        passages, terms, _ = self._passages(
            Words(*(column[text_slice] for column in words))
        )
        best = 0
        for entry in range(*np.searchsorted(self.item_of_entry, [item, item + 1])):
            start, end = self.entry_starts[entry : entry + 2]
            positions = start + np.searchsorted(self.posted[start : end - 1], terms)
            best = np.bincount(
                passages, self.impacts[positions] * (self.posted[positions] == terms)
            ).max(initial=best)
        return min(best / FULL_SCORE, 1)

    def _verify(
        self,
        doc_ids: pa.Array,
        words: Words,
        rows: np.ndarray,
        items: np.ndarray,
        scores: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        """Yield the candidates that meet the overlap or consecutive-word threshold."""
        config = self.matching
        is_candidate = np.isin(words.rows, rows)
        doc_ngrams = _hash_ngrams(
            words.hashes[is_candidate],
            words.rows[is_candidate],
            config.run_words,
            beyond=0,
        )
        doc_ngrams = np.sort(doc_ngrams + splitmix64(words.rows[is_candidate]))
        for start, end in runs(np.cumsum(self.lengths[items]) // VERIFY_BATCH_WORDS):
            row = rows[start:end]
            item = items[start:end]
            score = scores[start:end]
            match_mask = self._repeated_words(doc_ngrams, row, item)
            question_overlap, answer_overlap = self._overlaps(match_mask, item)
            has_long_match = (
                _longest_match_lengths(match_mask, self.lengths[item])
                >= config.telling_stretch
            )
            is_match = has_long_match | (
                np.minimum(question_overlap, answer_overlap) >= config.min_overlap
            )
            for unscored in np.flatnonzero(is_match & (score == 0)):
                score[unscored] = self._best_score(words, row[unscored], item[unscored])
            columns = [
                doc_ids.take(row),
                self.ids.take(item),
                score,
                question_overlap,
                answer_overlap,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "item_id", *_MATCH_METRICS]
            ).filter(is_match)

    def _repeated_words(
        self, doc_ngrams: np.ndarray, rows: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """Return a flat mask of the item words covered by an n-gram that also occurs in the paired text."""
        lengths = self.lengths[items]
        item_ngrams = self.runs[expand_ranges(self.starts[items], lengths)] + np.repeat(
            splitmix64(rows), lengths
        )
        is_match_start = (
            doc_ngrams[np.searchsorted(doc_ngrams[:-1], item_ngrams)] == item_ngrams
        )
        return (
            np.convolve(is_match_start, np.ones(self.matching.run_words))[
                : len(is_match_start)
            ]
            > 0
        )

    def _overlaps(self, match_mask: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Return the fraction of matched words per item as two rows: question overlap and answer overlap."""
        sizes = np.column_stack(
            [self.asked[items], self.lengths[items] - self.asked[items]]
        ).ravel()
        unmatched_counts = np.bincount(
            np.repeat(np.arange(len(sizes)), sizes), ~match_mask, len(sizes)
        )
        return (1 - unmatched_counts / np.maximum(sizes, 1)).reshape(-1, 2).T


def _longest_match_lengths(match_mask: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the maximum number of consecutive matched words for each item, given the item lengths."""
    starts = np.cumsum(lengths) - lengths
    positions = np.arange(len(match_mask))
    last_break = np.maximum.accumulate(
        np.where(match_mask, np.repeat(starts - 1, lengths), positions)
    )
    return np.maximum.reduceat(positions - last_break, starts)


def _hash_ngrams(
    hashes: np.ndarray, rows: np.ndarray, n: int, beyond: int
) -> np.ndarray:
    """Hash the n-gram starting at each word, filling with ``beyond`` where it would run past the end of the text."""
    ngram_hashes = np.zeros(len(hashes), np.uint64)
    for offset in range(n):
        ngram_hashes = splitmix64(
            ngram_hashes + np.roll(hashes, -offset).view(np.uint64)
        )
    last_word_rows = np.append(rows, np.full(n, -1))[n - 1 : n - 1 + len(rows)]
    return np.where(last_word_rows == rows, ngram_hashes, beyond)
