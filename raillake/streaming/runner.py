"""Read raw tables as streams and commit each micro-batch to a store exactly once."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from raillake.runtime import settings
from raillake.sources.files import Files
from raillake.sources.store import Commit, Store
from raillake.sources.tables import SCHEMAS, has_table, table_path

BatchHandler = Callable[[Commit, DataFrame], None]

FILES_PER_BATCH = 1000
EVERY_WAITING_FILE = 2**31 - 1
# State is unbounded without a watermark, so keep it on disk in RocksDB unless the session overrides this.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the files of a raw table, oldest first, with its declared schema."""
    if not has_table(spark, data_dir, table):
        raise FileNotFoundError(table_path(data_dir, table))
    # Raise maxFileAge because by default Spark ignores files more than a week older than the latest one.
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # Use a glob pattern so the path can be either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{table}}}.parquet")


def checkpoint_folder(store: Store, name: str) -> str:
    """Return the checkpoint directory that holds a stream's progress and state."""
    return f"{store.location}/_streams/{name}"


def get_stream_id(store: Store, name: str) -> str | None:
    """Return the query ID Spark assigned on the first run, if any. It is stable for the checkpoint's lifetime."""
    files = Files(store.spark, store.location)
    path = f"{checkpoint_folder(store, name)}/metadata"
    return json.loads(files.read_text(path))["id"] if files.exists(path) else None


def process_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    handler: BatchHandler,
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call ``handler`` on each micro-batch and publish its writes as one commit.

    If ``every`` sets a trigger interval, such as ``"10 seconds"``, this runs until the query is stopped.
    Otherwise it processes all available data and returns. Spark replays any batch not checkpointed as complete,
    so each commit's run ID is derived from the stream and batch IDs, and published batches are not reapplied.
    Raises ``RuntimeError`` if the table ``name`` exists but its checkpoint is missing, to avoid double-counting rows.
    """
    if name in store.snapshot() and get_stream_id(store, name) is None:
        raise RuntimeError(
            f"The checkpoint of {name} in {store.location} is lost. Start again with a new output."
        )

    def get_run_id(batch_id: int) -> str:
        return f"{name}-{get_stream_id(store, name)}-batch-{batch_id}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_id = get_run_id(batch_id)
        if store.has_run(run_id):
            # Stateful operators update their state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        # Spark disables adaptive query execution for stateful streams, but a micro-batch is a static DataFrame.
        with (
            settings(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}),
            Store(batch_df.sparkSession, store.location).commit(run_id) as commit,
        ):
            handler(commit, batch_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    defaults = {
        key: value
        for key, value in _STATE_STORE_SETTINGS.items()
        if store.spark.conf.get(key, None) is None
    }
    with settings(store.spark, defaults):
        query = writer.start(checkpointLocation=checkpoint_folder(store, name))
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not store.has_run(get_run_id(0)):
        # No data has arrived yet. Commit an empty batch so the output tables still exist.
        commit_batch(store.spark.createDataFrame([], stream.schema), -1)
