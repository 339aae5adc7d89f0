"""Five-stage pipeline that turns raw documents into a training mix.

Each stage consumes the previous stage's output. Results are written to Parquet and read back, so losing an
executor never recomputes earlier stages. The first four stages only filter rows; the last resamples and
orders them. Null texts are dropped by the language stage, an empty table passes through, and extra columns are
kept unless the mix has a column of the same name. See the operator docstrings for other edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raillake.llm.decontamination import drop_contaminated, split_items
from raillake.llm.language import fit_language_model, filter_known_languages
from raillake.llm.queries import read_corpus_table
from raillake.llm.simhash import drop_near_duplicates
from raillake.llm.source_mixing import mix_sources
from raillake.llm.toxicity import drop_toxic, fit_toxicity
from raillake.runtime import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop documents scoring 0.7 or more. No-op without labels."""
    return drop_toxic(
        docs,
        fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels")),
        threshold=0.7,
    )


def remove_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts without letters and, if the corpus has language labels, texts that match none of those languages."""
    return filter_known_languages(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the lowest id from each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        docs, split_items(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mix_by_temperature(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by temperature sampling, using the remaining token count as the budget."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unknown_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_items),
    ("source_mixing", mix_by_temperature),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
