"""Queries that run each operator with its production settings over its full input table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raillake.llm.chats import format_chats, link_replies
from raillake.llm.decontamination import contamination_report, split_items
from raillake.llm.embeddings import ForestConfig, cluster_embeddings
from raillake.llm.html_examples import generate_labelled_pages
from raillake.llm.html_text import extract_main_text, fit_block_tree
from raillake.llm.language import fit_language_model, identify_languages
from raillake.llm.lm_scoring import fit_models, score_texts
from raillake.llm.simhash import cluster_by_simhash
from raillake.llm.source_mixing import ADDED_COLUMNS, mix_sources
from raillake.llm.toxicity import fit_toxicity, score_toxicity
from raillake.llm.warc import read_pages, write_archive
from raillake.runtime import new_scratch_folder, repartition_small_scan
from raillake.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the data directory, repartitioning it if it is too small to use all cores."""
    return repartition_small_scan(spark.read.parquet(table_path(data_dir, table)))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the given fold, based on the CRC-32 of its id. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read them back through the index, and return their record metadata."""
    archive_dir = new_scratch_folder(spark, "web-archive")
    index_df = write_archive(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    pages_df = read_pages(index_df, archive_dir)
    return pages_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(3, 1)
    model = fit_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scores_df = score_toxicity(documents, model, threshold=0.7)
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SimHash fingerprint and near-duplicate cluster of every document."""
    return cluster_by_simhash(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a fifth of them from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(5, 0)
    predictions_df = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge count and near-duplicate cluster of every embedding."""
    return cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), ForestConfig(threshold=0.93)
    )


def reply_ordered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as chats in reply order, with quoted text removed."""
    return format_chats(
        link_replies(read_corpus_table(spark, data_dir, "conversations"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the context-mixing and unigram models, holding out a fifth from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(5, 1)
    scores_df = score_texts(documents, *fit_models(documents.filter(~is_held_out)))
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.drop("doc_id").columns
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items that each document contains."""
    items_df = split_items(read_corpus_table(spark, data_dir, "benchmark"))
    return contamination_report(
        read_corpus_table(spark, data_dir, "documents"), items_df
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    tree = fit_block_tree(generate_labelled_pages(spark))
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"), tree).select(
        "page_id", "url", "text", "n_chars"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampling schedule for a corpus-sized source mix: each sampled document, its epoch and its position."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return mix_sources(documents).select("doc_id", "source", *ADDED_COLUMNS)
