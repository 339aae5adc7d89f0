"""Key-based deduplication for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row for each key, ordered by ``order_by``. Null keys form one group.

    Spark applies the rank limit on both sides of the shuffle, so each map task emits one row per
    key regardless of how many duplicates it read.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per ``key`` in the micro-batch where it first appears. Only keys are kept in state.

    Spark's streaming ``dropDuplicates`` shuffles every row, so rows are deduplicated map-side first.
    """
    return deduplicate_within_batches(stream, key).dropDuplicates([key])


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each ``key``, including null, within each Arrow batch. Does not shuffle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)
