"""Streaming sliding-window metrics over the access log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raillake.operators.dedup import deduplicate_stream
from raillake.plans.monitoring.access_log import METRIC_INPUTS, WindowMetric
from raillake.runtime import materialize
from raillake.sources.store import Commit, Store
from raillake.streaming.runner import process_stream


def maintain_metric(
    access_log: DataFrame,
    store: Store,
    metric: WindowMetric,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Incrementally update and return the table named after ``metric``, deduplicating by request id.

    Streaming state holds only the seen request ids. Window sums are persisted in the store so that late
    requests can still update them, and each micro-batch upserts only the affected windows.
    """
    unique_requests = deduplicate_stream(
        access_log.select(*METRIC_INPUTS), "request_id"
    )
    process_stream(
        unique_requests,
        store,
        metric.name,
        partial(_upsert_request_batch, metric),
        trigger_interval,
    )
    return store.read(metric.name)


def _upsert_request_batch(
    metric: WindowMetric, commit: Commit, requests: DataFrame
) -> None:
    sums_table = f"{metric.name}_sums"
    sums = metric.sums(requests)
    if sums_table in commit:
        batch_sums = materialize(sums)
        stored_sums = commit.read(
            sums_table, matching=batch_sums.select("window_start")
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in batch_sums.columns
            if name not in metric.key
        ]
        sums = batch_sums.unionByName(stored_sums).groupBy(metric.key).agg(*sum_exprs)
    updated_sums = commit.upsert(sums_table, sums, metric.key)
    commit.upsert(metric.name, metric.finish(updated_sums), metric.key)
