"""Entry points for the streaming jobs.

Each job reads a raw table under ``data_dir`` as a file stream, oldest first and at most
``files_per_batch`` files per micro-batch, and writes its tables and checkpoint to the store at ``output``.
By default it processes all available files and returns the resulting table; rerun it on the same store
to pick up new files. If ``every`` sets a trigger interval, such as ``"10 seconds"``, it runs until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raillake.plans.learning import scoring
from raillake.plans.learning.jobs import train_serving_model
from raillake.plans.learning.models import MODEL, load_model
from raillake.plans.monitoring import access_log
from raillake.sources.code_lists import read_code_lists
from raillake.sources.store import Commit, Store
from raillake.streaming.runner import (
    EVERY_WAITING_FILE,
    FILES_PER_BATCH,
    process_stream,
    read_stream,
)
from raillake.streaming.series import COUNTER_TOTALS, TARGET_STATUS, maintain_summary
from raillake.streaming.warehouse import maintain_warehouse
from raillake.streaming.windows import maintain_metric


def request_rate_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track each handler's requests per second over a one-minute sliding window."""
    requests_df = read_stream(spark, data_dir, "api_requests", files_per_batch)
    return maintain_metric(
        requests_df, Store(spark, output), access_log.REQUEST_RATE, every
    )


def error_ratio_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track the fraction of requests that return a server error over a five-minute sliding window."""
    requests_df = read_stream(spark, data_dir, "api_requests", files_per_batch)
    return maintain_metric(
        requests_df, Store(spark, output), access_log.ERROR_RATIO, every
    )


def latency_p95_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track each handler's p95 latency over a five-minute sliding window, using fixed histogram buckets."""
    requests_df = read_stream(spark, data_dir, "api_requests", files_per_batch)
    return maintain_metric(
        requests_df, Store(spark, output), access_log.LATENCY_P95, every
    )


def status_volume_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track request volume by status class over a five-minute sliding window."""
    requests_df = read_stream(spark, data_dir, "api_requests", files_per_batch)
    return maintain_metric(
        requests_df, Store(spark, output), access_log.STATUS_VOLUME, every
    )


def target_status_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track each scrape target's current status and cumulative availability."""
    scrapes_df = read_stream(spark, data_dir, "metric_samples", files_per_batch)
    return maintain_summary(scrapes_df, Store(spark, output), TARGET_STATUS, every)


def counter_totals_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track each request counter's total increase, handling counter resets and out-of-order samples."""
    scrapes_df = read_stream(spark, data_dir, "metric_samples", files_per_batch)
    return maintain_summary(scrapes_df, Store(spark, output), COUNTER_TOTALS, every)


def frequency_predict_stream(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score each prediction request exactly once with the model saved at ``models``.

    If ``models`` is not set, the first run trains a random forest and saves it at ``output`` for later runs.
    The model is loaded once, and the ``answers`` table records which model was used.
    """
    store = Store(spark, output)
    if not models and MODEL not in store.snapshot():
        train_serving_model(spark, data_dir, store.location)
    model = load_model(Store(spark, models or store.location).snapshot())
    requests_df = scoring.prediction_requests(
        read_stream(spark, data_dir, "api_requests", files_per_batch)
    )
    columns = ["request_id", "ts", "outcome", "frequence_semaine_predite"]

    def score_batch(commit: Commit, batch_df: DataFrame) -> None:
        commit.append(
            "answers",
            scoring.answer(model, batch_df).select(*columns, "modele", "setting"),
        )

    process_stream(requests_df, store, "answers", score_batch, every)
    return store.read("answers").select(columns)


def warehouse_stream_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    every: str | None = None,
    files_per_batch: int = EVERY_WAITING_FILE,
    accept_late_rows: bool = False,
) -> DataFrame:
    """Incrementally load files arriving in ``trip_exports`` into the new or existing warehouse at ``warehouse``.

    By default, all pending files form one micro-batch, ordered by ``row_id``. Rows that sort before already
    loaded rows fail the stream, unless ``accept_late_rows`` is set, in which case arrival order takes precedence.
    """
    exports_df = read_stream(spark, data_dir, "trip_exports", files_per_batch)
    code_lists = read_code_lists(spark, data_dir)
    return maintain_warehouse(
        exports_df, code_lists, Store(spark, warehouse), every, accept_late_rows
    )
