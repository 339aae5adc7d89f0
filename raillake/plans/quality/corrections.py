"""Incrementally upsert trips so that operators' later exports correct their earlier ones."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raillake.functions.numbers import ceil_div
from raillake.operators.dedup import keep_first
from raillake.operators.joins import lookup
from raillake.operators.ranking import with_row_number
from raillake.plans.quality.cleaning import is_complete, standardise
from raillake.runtime import stage, run_concurrently
from raillake.sources.store import Store
from raillake.sources.tables import TRIP_COLUMNS

TRIPS = "corrected_trips"
APPLIED_FILES = "applied_files"


def _files(df: DataFrame) -> DataFrame:
    return df.groupBy("file_name").agg(
        F.count("*").alias("rows"), F.max("row_id").alias("last_row_id")
    )


def apply_delivery(store: Store, delivery: DataFrame) -> None:
    """Upsert standardised export rows into the trips table and record their files in one commit.

    The latest version of each trip, by ``exported_at`` and then ``row_id``, overwrites every column,
    so deliveries are idempotent and can be applied in any order. Incomplete rows are ignored.
    Only new trips and newer versions are written, and only three columns of the stored table are read.
    """
    version = F.struct("exported_at", "row_id")
    complete_rows = delivery.filter(is_complete()).select(
        "row_id", "exported_at", *TRIP_COLUMNS
    )
    updates = keep_first(
        complete_rows, ["trip_id"], [F.desc("exported_at"), F.desc("row_id")]
    )
    with store.commit() as commit:
        if TRIPS in commit:
            existing = commit.read(TRIPS, matching=delivery.select("trip_id")).select(
                "trip_id", version.alias("held")
            )
            is_new_version = F.isnull("held") | (version > F.col("held"))
            updates = (
                updates.join(existing, "trip_id", "left")
                .filter(is_new_version)
                .select(complete_rows.columns)
            )
        run_concurrently(
            store.spark,
            [
                lambda: commit.upsert(TRIPS, updates, ["trip_id"]),
                lambda: commit.upsert(APPLIED_FILES, _files(delivery), ["file_name"]),
            ],
        )


def apply_pending_exports(
    store: Store, exports: DataFrame, max_deliveries: int = 3
) -> None:
    """Apply the files in raw ``exports`` that are new or have new rows, in ingestion order.

    The backlog is split into at most ``max_deliveries`` commits of whole files. An interrupted job
    loses at most one commit and resumes with the remaining files on the next run.
    """
    if max_deliveries < 1:
        raise ValueError("At least one delivery is needed.")
    pending_files = _files(exports)
    snapshot = store.snapshot()
    if APPLIED_FILES in snapshot:
        pending_files = pending_files.join(
            snapshot.read(APPLIED_FILES), pending_files.columns, "anti"
        )
    ordered_files = with_row_number(pending_files, ["last_row_id"])
    pending_count = ordered_files.count()
    if not pending_count and TRIPS in snapshot:
        return
    files_per_delivery = max(1, math.ceil(pending_count / max_deliveries))
    assignments = ordered_files.select(
        "file_name", ceil_div(F.col("position"), files_per_delivery).alias("delivery")
    )
    backlog = stage(
        standardise(lookup(exports, assignments, ["file_name"], "inner")), "backlog"
    )
    # Apply at least one delivery so that the tables are created even when there are no files.
    for delivery_index in range(max(1, math.ceil(pending_count / files_per_delivery))):
        apply_delivery(store, backlog.filter(F.col("delivery") == delivery_index + 1))
