"""Cluster runtime helpers: shared scratch space, lineage truncation and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

import raillake

T = TypeVar("T")
# Slightly slower than the default codec, but produces smaller files.
HIGH_COMPRESSION_CODEC = "zstd"

# Pickle the library's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(raillake)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="raillake-")
    if checkpoint_dir is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, prefix: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    Prefer this to :func:`materialize` for wide DataFrames that are read several times and for join
    inputs: readers get column pruning, and the planner sees the table's actual size.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(spark, prefix)
    df.write.parquet(folder, compression=compression)
    return spark.read.schema(df.schema).parquet(folder)


def repartition_small_scan(scan: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition a file scan by ``keys`` across all cores if it would use at most a quarter of them.

    Useful before expensive per-row work. Larger inputs are not shuffled.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan
        if 4 * scan.rdd.getNumPartitions() > cores
        else scan.repartition(cores, *keys)
    )


def get_heap_megabytes(spark: SparkSession) -> int:
    """Return the executor heap size in megabytes, or the driver's in local mode."""
    role = (
        "driver" if spark.sparkContext.master.split("[")[0] == "local" else "executor"
    )
    return spark.sparkContext._jsc.getConf().getSizeAsMb(f"spark.{role}.memory", "1g")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
