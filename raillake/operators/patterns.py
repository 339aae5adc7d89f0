"""Bulk wildcard pattern matching that uses an n-gram index to avoid a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raillake.functions.text import matches_wildcards
from raillake.operators.joins import lookup
from raillake.operators.parsing import with_column_no_pushdown
from raillake.runtime import stage

NGRAM_LENGTHS = (0, 1, 2, 4, 7, 12)


def _explode_ngrams(df: DataFrame, input_col: str) -> DataFrame:
    """Explode ``input_col`` into one row per n-gram (``gram``) of ``length`` characters."""
    start_positions = (
        f"sequence(1, if(length = 0, 1, length({input_col}) - length + 1))"
    )
    return (
        df.filter(f"length({input_col}) >= length")
        .selectExpr("*", f"explode({start_positions}) as start")
        .selectExpr("*", f"substring({input_col}, start, length) as gram")
    )


def match_patterns(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """Return all matching (``pattern``, ``text``) pairs. Both inputs must be deduplicated.

    A text can match only if it contains every literal segment of the pattern. Each pattern is
    therefore keyed by the rarest n-gram in those segments and evaluated only against the texts that
    contain it. A wildcard-only pattern is keyed by the empty string and evaluated against all texts,
    since it may match any of them.
    """
    literals = F.split("pattern", "[%_]")
    max_literal_length = F.array_max(
        F.transform(literals, lambda literal: F.length(literal))
    )
    ngram_length = F.array_max(
        F.filter(F.lit(list(NGRAM_LENGTHS)), lambda size: size <= max_literal_length)
    )
    segments = with_column_no_pushdown(patterns, "length", ngram_length).withColumn(
        "piece", F.explode(literals)
    )
    pattern_ngrams = stage(
        _explode_ngrams(segments, "piece").select("pattern", "gram"), "pattern-grams"
    )
    text_ngrams = _explode_ngrams(
        texts.selectExpr("text", f"explode(array{NGRAM_LENGTHS}) as length"), "text"
    )
    shared_ngrams = lookup(
        text_ngrams, pattern_ngrams.select("gram").distinct(), ["gram"], "semi"
    )
    inverted_index = stage(shared_ngrams.select("gram", "text"), "text-grams")
    frequency_order = F.struct(F.zeroifnull("count"), "gram")
    rarest_ngrams = (
        lookup(pattern_ngrams, inverted_index.groupBy("gram").count(), ["gram"])
        .groupBy("pattern")
        .agg(F.min_by("gram", frequency_order).alias("gram"))
    )
    return (
        inverted_index.join(rarest_ngrams, "gram")
        .filter(matches_wildcards(F.col("text"), F.col("pattern")))
        .select("pattern", "text")
        .distinct()
    )
