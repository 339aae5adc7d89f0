"""An exact unigram model with additive smoothing, used as a baseline for other language models.

Text is tokenised by lowercasing A to Z, splitting on ASCII whitespace and appending an end-of-text token.
The vocabulary is a table that grows with the corpus. Frequent tokens are looked up map-side to keep
hot keys out of the shuffle; all other tokens are joined to the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raillake.llm.batches import to_list_array, iter_chunks
from raillake.operators.joins import lookup
from raillake.runtime import stage

SMOOTHING = 0.5
# Words never contain spaces, so this token cannot collide with one.
END_TOKEN = " "
MAX_FREQUENT_TOKEN_LENGTH = 32
BATCH_BYTES = 6 << 20


@dataclass(frozen=True)
class UnigramModel:
    """Tables of ``token`` and ``count`` for the frequent and remaining tokens, with total and distinct counts."""

    frequent: pa.Table
    others: DataFrame
    tokens: int
    distinct: int

    def tally(self, text: Column | str) -> Column:
        """Compute map-side token statistics without the vocabulary join. :meth:`complete` turns them into scores."""
        frequent = self.frequent

        @F.arrow_udf("struct<tokens: bigint, logs: double, others: array<string>>")
        def compute_stats(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _compute_token_stats(chunk, frequent)
                    for chunk in iter_chunks(texts, BATCH_BYTES)
                ]
            )

        return compute_stats(text)

    def complete(self, df: DataFrame) -> DataFrame:
        """Replace ``tally`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` (log10 probability)."""
        indexed = stage(
            df.withColumn("row", F.monotonically_increasing_id()), "tallies"
        )
        matched = lookup(
            indexed.select("row", F.explode("tally.others").alias("token")),
            self.others,
            ["token"],
            "inner",
        )
        matched = matched.groupBy("row").agg(
            F.count("*").alias("found"), F.expr(f"sum(log10(count + {SMOOTHING})) logs")
        )
        num_tokens = F.col("tally.tokens")
        num_unknown = F.col("sought") - F.coalesce("found", F.lit(0))
        log_sum = (
            F.col("tally.logs")
            + F.coalesce("logs", F.lit(0.0))
            + num_unknown * math.log10(SMOOTHING)
        )
        pruned = indexed.withColumns(
            {
                "sought": F.size("tally.others"),
                "tally": F.col("tally").dropFields("others"),
            }
        )
        return pruned.join(matched, "row", "left").select(
            *df.drop("tally").columns,
            num_tokens.alias("n_tokens"),
            (num_tokens - num_unknown).alias("n_known"),
            F.lit(self.tokens).cast("bigint").alias("train_tokens"),
            (
                log_sum
                - num_tokens * math.log10(self.tokens + SMOOTHING * (self.distinct + 1))
            ).alias("base_score"),
        )


def fit_unigrams(documents: DataFrame, max_frequent: int = 1 << 22) -> UnigramModel:
    """Fit a unigram model by counting the tokens in ``text``. Null is treated as empty text.

    A token is frequent if it is short and has a relative frequency of at least ``1 / max_frequent``, so at most
    ``max_frequent`` tokens qualify. This setting affects the cost of scoring but not the scores.
    """
    partial_counts = documents.select("text").mapInArrow(
        _count_tokens, "token string, count bigint"
    )
    counts = stage(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")), "vocabulary"
    )
    num_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    is_frequent = (F.col("count") >= num_tokens / max_frequent) & (
        F.octet_length("token") <= MAX_FREQUENT_TOKEN_LENGTH
    )
    return UnigramModel(
        counts.filter(is_frequent).toArrow().combine_chunks(),
        counts.filter(~is_frequent),
        num_tokens,
        vocab_size,
    )


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase words. Empty text and leading or trailing whitespace produce empty strings."""
    return pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return parallel arrays of row indices and tokens, with all words first and all end tokens last."""
    word_lists = _split_words(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    row_ids = np.concatenate(
        [word_lists.value_parent_indices().to_numpy()[non_empty], np.arange(len(texts))]
    )
    return row_ids, pa.concat_arrays(
        [words.filter(non_empty), pa.repeat(END_TOKEN, len(texts))]
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_chunks(batch["text"], BATCH_BYTES):
            counts = pa.record_batch(
                _split_words(texts).flatten().value_counts().flatten(),
                ["token", "count"],
            )
            yield counts.filter(pc.not_equal(counts["token"], ""))
            yield pa.record_batch([[END_TOKEN], [len(texts)]], schema=counts.schema)


def _compute_token_stats(texts: pa.Array, frequent: pa.Table) -> pa.StructArray:
    row_ids, tokens = _tokenize(texts)
    frequent_ids = pc.index_in(tokens, frequent["token"]).fill_null(-1).to_numpy()
    log_counts = np.append(np.log10(frequent["count"].to_numpy() + SMOOTHING), 0)[
        frequent_ids
    ]
    misses = np.flatnonzero(frequent_ids < 0)
    misses = misses[np.argsort(row_ids[misses], kind="stable")]
    fields = [
        np.bincount(row_ids),
        np.bincount(row_ids, log_counts),
        to_list_array(row_ids[misses], tokens.take(misses), len(texts)),
    ]
    return pa.StructArray.from_arrays(fields, ["tokens", "logs", "others"])
