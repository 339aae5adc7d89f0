"""Test that each pipeline stage removes exactly the documents it should reject."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from raillake.runtime import stage
from tests.llm.support import generate_text
from tests.support import collect_sorted_tuples

BENCHMARK_ITEM = generate_text("item", 24)
TEXTS = {
    doc_id: generate_text(doc_id, lang=("en", "de")[doc_id % 2])
    for doc_id in range(120)
}
# The toxic terms are made-up placeholders.
TOXIC_TEXTS = {
    doc_id: f"{generate_text(doc_id)} grumph blarg" for doc_id in range(200, 230)
}
REJECTS_BY_STAGE = {
    "toxicity": TOXIC_TEXTS,
    "language_id": {300: None, 302: "", 304: "1234 !!!", 306: "日本語の文章です"},
    "simhash_near_dedup": {
        400: TEXTS[0],
        402: TEXTS[2].upper(),
        404: f"{generate_text('long', 3000)} more",
    },
    "benchmark_decontamination": {500: f"{generate_text(500)} {BENCHMARK_ITEM}"},
}
CLEAN_TEXTS = TEXTS | {120: generate_text("long", 3000)}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    documents = [
        *CLEAN_TEXTS.items(),
        (4, TEXTS[4]),
        *(row for rejects in REJECTS_BY_STAGE.values() for row in rejects.items()),
    ]
    tables = {
        "documents": [
            {
                "doc_id": doc_id,
                "text": text,
                "lang": ("en", "de")[doc_id % 2],
                "source": "web" if doc_id % 4 else None,
                "score": "x",
            }
            for doc_id, text in documents
        ],
        "labels": [
            {"doc_id": doc_id, "toxic": int(doc_id in TOXIC_TEXTS)}
            for doc_id in [*range(100), *range(200, 225)]
        ],
        "benchmark": [
            {"item_id": 0, "text": BENCHMARK_ITEM},
            {"item_id": 1, "text": generate_text("other", 24)},
        ],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_documents(spark, corpus_dir, monkeypatch):
    stage_outputs = {}
    monkeypatch.setattr(
        corpus_pipeline,
        "stage",
        lambda df, name: stage_outputs.setdefault(name, stage(df, name)),
    )
    mixed_df = corpus_pipeline.run(spark, corpus_dir)
    assert list(stage_outputs) == [*REJECTS_BY_STAGE, "source_mixing"]

    remaining_ids = CLEAN_TEXTS.keys() | {
        doc_id for rejects in REJECTS_BY_STAGE.values() for doc_id in rejects
    }
    for name, rejects in REJECTS_BY_STAGE.items():
        remaining_ids -= rejects.keys()
        assert {
            doc_id for (doc_id,) in collect_sorted_tuples(stage_outputs[name], "doc_id")
        } == remaining_ids
        assert stage_outputs[name].columns == [
            "doc_id",
            "text",
            "lang",
            "source",
            "score",
        ]
    assert stage_outputs["benchmark_decontamination"].count() == len(CLEAN_TEXTS)
    tokens_by_source = dict(
        collect_sorted_tuples(mixed_df.groupBy("source").agg(F.sum("n_tokens")))
    )
    assert len(tokens_by_source) == 2 and mixed_df.agg(F.max("epoch")).first()[0] == 1
    assert set(collect_sorted_tuples(mixed_df, "doc_id", "text")) <= set(
        CLEAN_TEXTS.items()
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, corpus_dir, name):
    empty_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").limit(0)
    assert dict(corpus_pipeline.STAGES)[name](spark, empty_df, corpus_dir).isEmpty()
