"""Incrementally load a stream of export rows into the star-schema warehouse.

Previously seen trip ids are held in keyed streaming state, so each micro-batch looks up only its own ids. A new stream
seeds its state with the ids recorded in the warehouse. A full load replaces the warehouse and so starts a new stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raillake.functions.text import strip
from raillake.operators.joins import flag_candidates, union_all
from raillake.plans.quality.cleaning import DUPLICATE_CANDIDATE_COLUMN, standardise
from raillake.plans.warehouse.loading import KEY_REPORT, SEEN_TRIPS, extend_warehouse
from raillake.plans.warehouse.reading import PublishedWarehouse, cast_decimals_to_double
from raillake.runtime import materialize
from raillake.sources.store import Commit, Snapshot, Store
from raillake.streaming.runner import checkpoint_folder, process_stream, get_stream_id

STREAM_POSITION_TABLE = "stream_position"
_SEEN_TRIPS_SCHEMA = "trip_id string, row_id bigint"
# A trip count row has 3 columns and an export row has 21, so counts need at most a seventh as many partitions.
_COUNTS_PER_ROW = 7


class OutOfOrderRowsError(ValueError):
    """Raised when a batch contains a ``row_id`` below the stream's high-water mark."""


def maintain_warehouse(
    exports: DataFrame,
    code_lists: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
    accept_late_rows: bool = False,
) -> DataFrame:
    """Load a stream of export rows into the warehouse and return the published services.

    Each micro-batch commits its services together with their parent rows, its rejected rows and its
    quality metrics. Rows with a previously seen trip id are dropped. A ``row_id`` below the high-water mark
    fails the stream unless ``accept_late_rows`` is set, in which case arrival order takes precedence.
    """
    start = store.snapshot()
    stream_name = (
        f"exports-after-{start.folder(KEY_REPORT).rpartition('/')[2]}"
        if KEY_REPORT in start
        else "exports"
    )
    trip_id = strip(F.col("trip_id"))
    incoming_ids = exports.select(trip_id.alias("trip_id"), "row_id")
    grouped_by_trip = union_all(
        [incoming_ids, _stream_initial_trip_ids(start, store, stream_name)]
    ).groupBy("trip_id")
    trip_counts = grouped_by_trip.agg(
        F.count("*").alias("copies"),
        F.expr("coalesce(min(recorded), min(row_id)) as row_id"),
    )

    def load_batch(commit: Commit, batch: DataFrame) -> None:
        batch = materialize(batch)
        export_rows = (
            batch.filter("so_far is null").drop("so_far").withColumn("trip_id", trip_id)
        )
        min_row_id, max_row_id, num_nonempty_partitions = _get_batch_stats(export_rows)
        _advance_high_water_mark(
            commit,
            min_row_id,
            max_row_id,
            get_stream_id(store, stream_name),
            accept_late_rows,
        )
        if num_nonempty_partitions <= max(
            1, store.spark.sparkContext.defaultParallelism // 4
        ):
            # With so few input partitions, most cores would be idle during cleaning and broadcast joins.
            export_rows = materialize(export_rows.repartition("row_id"))
        # Flag before standardising so each row is cleaned once, although candidates and unique rows are read separately.
        total_counts = batch.filter("so_far is not null").select("so_far.*")
        standardised_rows = standardise(
            flag_candidates(
                export_rows, total_counts, "trip_id", DUPLICATE_CANDIDATE_COLUMN
            )
        )
        duplicate_candidates = materialize(
            standardised_rows.filter(DUPLICATE_CANDIDATE_COLUMN)
        )
        unique_rows = standardised_rows.filter(~F.col(DUPLICATE_CANDIDATE_COLUMN))
        # A trip was seen before if its running count exceeds its count in this batch.
        signed_counts = union_all(
            [total_counts, duplicate_candidates.selectExpr("trip_id", "-1L as copies")]
        )
        prior_counts = signed_counts.groupBy("trip_id").agg(
            F.sum("copies").alias("copies"), F.min("row_id").alias("row_id")
        )
        extend_warehouse(
            commit,
            union_all([duplicate_candidates, unique_rows]),
            prior_counts.filter("copies > 0"),
            code_lists,
        )

    # Without repartitioning, each state partition would add an idle task to every pass over a batch.
    num_partitions = max(
        1, int(store.spark.conf.get("spark.sql.shuffle.partitions")) // _COUNTS_PER_ROW
    )
    duplicate_counts = trip_counts.filter("copies > 1").repartition(
        num_partitions, "trip_id"
    )
    stream = union_all([exports, duplicate_counts.selectExpr("struct(*) as so_far")])
    process_stream(
        stream, store, stream_name, load_batch, trigger_interval, output_mode="update"
    )
    return cast_decimals_to_double(PublishedWarehouse(store.snapshot()).services())


def _stream_initial_trip_ids(
    start: Snapshot, store: Store, stream_name: str
) -> DataFrame:
    """Return a stream of the trip ids recorded in the warehouse when this stream first ran."""
    spark = store.spark
    seed_path = f"{checkpoint_folder(store, stream_name)}/trips_on_record"
    if get_stream_id(store, stream_name) is None:
        seen_trips = (
            start.read(SEEN_TRIPS)
            if SEEN_TRIPS in start
            else spark.createDataFrame([], _SEEN_TRIPS_SCHEMA).limit(0)
        )
        seen_trips.write.mode("append").parquet(seed_path)
    return (
        spark.readStream.schema(_SEEN_TRIPS_SCHEMA)
        .parquet(seed_path)
        .withColumnRenamed("row_id", "recorded")
    )


def _get_batch_stats(batch: DataFrame) -> tuple[int | None, int | None, int]:
    """Return the batch's minimum and maximum ``row_id`` and its number of non-empty partitions."""
    row_partitions = batch.select("row_id", F.spark_partition_id().alias("task"))
    return row_partitions.agg(
        F.min("row_id"), F.max("row_id"), F.size(F.collect_set("task"))
    ).first()


def _advance_high_water_mark(
    commit: Commit,
    min_row_id: int | None,
    max_row_id: int | None,
    stream_id: str,
    accept_late_rows: bool,
) -> None:
    """Record the highest ``row_id`` loaded by this stream, raising on late rows unless ``accept_late_rows`` is set."""
    if min_row_id is None:
        return
    if STREAM_POSITION_TABLE in commit and (
        high_water_mark := commit.read(STREAM_POSITION_TABLE)
        .filter(F.col("stream") == stream_id)
        .first()
    ):
        if min_row_id < high_water_mark.row_id and not accept_late_rows:
            raise OutOfOrderRowsError(
                f"Row {min_row_id} arrived after row {high_water_mark.row_id} was loaded. "
                "Load the warehouse in full, or accept late rows to let the order of arrival decide."
            )
        max_row_id = max(max_row_id, high_water_mark.row_id)
    position = commit.spark.range(max_row_id, max_row_id + 1, numPartitions=1).toDF(
        "row_id"
    )
    commit.replace(
        STREAM_POSITION_TABLE, position.withColumn("stream", F.lit(stream_id))
    )
