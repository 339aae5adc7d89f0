"""Test that source mixing meets its entropy targets and token budgets."""

import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from raillake.llm.queries import source_mix
from raillake.llm.source_mixing import (
    ADDED_COLUMNS,
    MixConfig,
    mix_sources,
    compute_source_weights,
)
from tests.llm.support import DOCUMENT_SCHEMA, get_physical_plan
from tests.support import read_raw_rows, collect_sorted_tuples

TOKENS_BY_SOURCE = {"web": 90_000, "books": 9_000, "code": 1_000}


def weights(spark, **config_options):
    sources_df = spark.createDataFrame(
        pd.DataFrame(TOKENS_BY_SOURCE.items(), columns=["source", "tokens"])
    ).coalesce(1)
    return compute_source_weights(sources_df, MixConfig(**config_options)).toPandas()


def normalised_entropy(proportions):
    return -sum(p * math.log(p) for p in proportions) / math.log(len(proportions))


def test_exponent_meets_target_entropy(spark):
    weights_pdf = weights(spark, target_entropy=0.8, max_epochs=100)
    raw_weights = weights_pdf.tokens**weights_pdf.exponent
    assert list(weights_pdf.weight) == pytest.approx(
        list(raw_weights / raw_weights.sum())
    )
    assert (
        0.8 <= normalised_entropy(weights_pdf.weight) < 0.8 + 1e-6
        and abs(weights_pdf.budget.sum() - 100_000) <= 1
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    weights_pdf = weights(spark, target_entropy=1, max_epochs=3, budget=50_000)
    assert 3 - 1e-5 < (weights_pdf.weight * 50_000 / weights_pdf.tokens).max() <= 3
    with pytest.raises(ValueError, match="epochs"):
        weights(spark, max_epochs=3, budget=300_001)


@pytest.mark.parametrize(("target", "exponent"), [(0, 1), (1, 0)])
def test_entropy_bounds_give_proportional_and_uniform_weights(spark, target, exponent):
    assert weights(spark, target_entropy=target, max_epochs=100).exponent[
        0
    ] == pytest.approx(exponent, abs=1e-6)


def test_each_source_is_sampled_by_block_up_to_its_token_budget(spark):
    rows = [
        (
            n,
            "word " * (n % 9),
            None,
            "web" if n < 2000 else "books" if n < 2300 else None,
        )
        for n in range(2400)
    ]
    corpus_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    config = MixConfig(target_entropy=0.85, block_tokens=40)
    mixed_df = mix_sources(corpus_df, config)
    assert "Python" not in get_physical_plan(mixed_df) and collect_sorted_tuples(
        mixed_df
    ) == collect_sorted_tuples(mix_sources(corpus_df.repartition(3), config))

    total_tokens = sum(n % 9 + 1 for n in range(2400))
    mixed_df = mixed_df.fillna("none").toPandas()
    assert (
        not mixed_df.duplicated(["doc_id", "epoch"]).any()
        and (mixed_df.n_tokens == mixed_df.doc_id % 9 + 1).all()
    )
    for source, source_pdf in mixed_df.groupby("source"):
        assert (
            0
            <= round(source_pdf.weight.iloc[0] * total_tokens)
            - source_pdf.n_tokens.sum()
            < 9
        )
        doc_count = {"web": 2000, "books": 300, "none": 100}[source]
        assert (source_pdf.epoch.value_counts().sort_index()[:-1] == doc_count).all()
        assert (source_pdf.groupby(["epoch", "block"]).position.nunique() == 1).all()
        assert 0.3 < (source_pdf.position < 0.5).mean() < 0.7
    rare_source_pdf = mixed_df[mixed_df.source == "none"].sort_values("position")
    first_epoch_blocks, second_epoch_blocks = (
        list(rare_source_pdf[rare_source_pdf.epoch == epoch].block.unique())
        for epoch in (0, 1)
    )
    assert first_epoch_blocks != second_epoch_blocks and sorted(
        first_epoch_blocks
    ) == sorted(second_epoch_blocks)
    block_sizes = rare_source_pdf.groupby(["epoch", "block"]).size()
    assert (
        sum(
            doc_count != block_sizes[0, block]
            for (_, block), doc_count in block_sizes.items()
        )
        <= 1
    )


def test_single_source_keeps_all_edge_case_rows_in_one_epoch(spark):
    rows = [
        (None, "a b"),
        (0, None),
        (1, ""),
        (2, "a\vb\xa0c"),
        (2, "a\vb\xa0c"),
        (3, "word " * 500_000),
    ]
    edge_cases_df = spark.createDataFrame(
        [(*row, None, None) for row in rows], DOCUMENT_SCHEMA
    )
    edge_cases_df = edge_cases_df.withColumns(
        {name: F.lit("clash") for name in ("row", "origin", "Epoch")}
    )
    mixed_df = mix_sources(edge_cases_df)
    assert mixed_df.columns == [*edge_cases_df.columns[:-1], *ADDED_COLUMNS]
    expected = [
        (doc_id, n_tokens, 0, "clash")
        for (doc_id, _), n_tokens in zip(rows, [3, 1, 1, 3, 3, 500_001])
    ]
    assert (
        collect_sorted_tuples(mixed_df, "doc_id", "n_tokens", "epoch", "origin")
        == expected
        and mix_sources(edge_cases_df.limit(0)).isEmpty()
    )


def test_source_mix_query_rebalances_sources(spark, larger_sample_dir):
    input_tokens = Counter()
    for row in read_raw_rows(larger_sample_dir, "documents"):
        input_tokens[row["source"]] += len(row["text"].split()) + 1
    output_tokens = (
        source_mix(spark, larger_sample_dir).toPandas().groupby("source").n_tokens.sum()
    )
    assert (
        0.9 * input_tokens.total()
        < output_tokens.sum()
        <= input_tokens.total() + len(input_tokens)
    )
    assert normalised_entropy(output_tokens / output_tokens.sum()) > normalised_entropy(
        [n_tokens / input_tokens.total() for n_tokens in input_tokens.values()]
    )
