"""Read and write indexed WARC archives.

An archive consists of WARC files and a Parquet index with each record's file, offset, length, URL and digest.
Readers select index rows with ordinary filters and joins; the selected byte ranges are then sorted, coalesced
when close together, and fetched. Tasks access the files through ``pyarrow.fs``, so the location must be a
shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from raillake.llm.batches import runs
from raillake.llm.warc_records import RESPONSE, REVISIT, Encoder, decode, payload_digest
from raillake.operators.joins import lookup
from raillake.runtime import stage
from raillake.sources.files import Files

_METADATA_FIELDS = [
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()),
]
_LOCATION_FIELDS = [
    ("file", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
]
INDEX_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        *_METADATA_FIELDS,
        *_LOCATION_FIELDS,
    ]
)
RECORD_SCHEMA = pa.schema([*_METADATA_FIELDS, ("payload", pa.binary())])

STORED_BYTES_PER_TASK = 32 << 20
PAYLOAD_BYTES_PER_BATCH = 8 << 20


def write_archive(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 0,
    crawled_at: datetime | None = None,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new archive and return its index.

    The payload is the UTF-8 encoded HTML; null is treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written as a response and the rest as
    revisits. Duplicate rows each get a record, and a page with a null id is always a response. A missing URL is
    written as a URN; the index keeps the original URLs. Other columns are ignored.

    A task rolls over to a new file after the batch that reaches ``file_bytes``. Each task attempt writes its own
    files, and the index, which Spark commits last, references only files from successful attempts.
    """
    spark = pages.sparkSession
    files = Files(spark, location)
    files.make_folder(f"{location}/records")
    records_uri = files.uri(f"{location}/records")
    encoder = Encoder(
        uuid.uuid4(),
        f"{(crawled_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(records_uri)
        for first_batch in batches:
            file_name = f"{uuid.uuid4().hex}.warc.gz"
            with fs.open_output_stream(
                f"{path}/{file_name}", compression=None, buffer_size=1 << 20
            ) as file:
                file.write(encoder.info(file_name))
                for batch in chain([first_batch], batches):
                    yield _append_records(batch, file, file_name, encoder)
                    if file.tell() >= file_bytes:
                        break

    payloads = pages.selectExpr(
        "bigint(page_id)", "url", "binary(coalesce(html, '')) as payload"
    )
    payloads = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    enriched = lookup(
        payloads, _find_revisits(payloads, min_revisit_bytes), ["page_id", "content"]
    )
    index_df = enriched.drop("content").mapInArrow(
        write_partition, from_arrow_schema(INDEX_SCHEMA)
    )
    index_df.write.parquet(f"{location}/index")
    return read_index(spark, location)


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read an archive's index: one row per record, with the columns of ``INDEX_SCHEMA``."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        f"{location}/index"
    )


def read_records(
    index_df: DataFrame, location: str, max_gap: int = 64 << 10, max_read: int = 4 << 20
) -> DataFrame:
    """Fetch the records for the given index rows, populating the ``RECORD_SCHEMA`` columns from the WARC files.

    Records at most ``max_gap`` bytes apart are coalesced into one read of up to ``max_read`` bytes. Payloads are
    verified against their digests; revisits have a null payload. All other columns pass through.
    """
    spark = index_df.sparkSession
    records_uri = Files(spark, location).uri(f"{location}/records")
    passthrough = [name for name in index_df.columns if name not in RECORD_SCHEMA.names]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(records_uri)
        for batch in chain.from_iterable(map(_split_by_file, batches)):
            with fs.open_input_file(f"{path}/{batch['file'][0].as_py()}") as file:
                ranges = batch["offset"].to_pylist(), batch["length"].to_pylist()
                members = read_ranges(file, *ranges, max_gap, max_read)
                records = _to_record_batch(
                    [decode(member) for member in members], RECORD_SCHEMA
                )
            yield pa.record_batch(
                [*batch.select(passthrough).columns, *records.columns],
                [*passthrough, *RECORD_SCHEMA.names],
            )

    stored_bytes = index_df.agg(F.sum("length")).first()[0] or 0
    num_tasks = max(
        math.ceil(stored_bytes / STORED_BYTES_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    # Include page_id in the range key so that a record referenced by many pages can be spread across partitions.
    ordered = index_df.repartitionByRange(
        num_tasks, "file", "offset", "page_id"
    ).sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(
        read_partition,
        StructType(
            [*index_df.select(passthrough).schema, *from_arrow_schema(RECORD_SCHEMA)]
        ),
    )


def read_pages(index_df: DataFrame, location: str) -> DataFrame:
    """Read ``page_id``, ``url`` and the ``RECORD_SCHEMA`` columns for the index rows, resolving revisit payloads."""
    requested = index_df.select(INDEX_SCHEMA.names)
    responses = read_records(
        requested.where(F.col("record_type") == RESPONSE), location
    )
    revisits = read_records(requested.where(F.col("record_type") == REVISIT), location)

    response_index = read_index(index_df.sparkSession, location).where(
        F.col("record_type") == RESPONSE
    )
    byte_ranges = response_index.groupBy(
        F.col("page_id").alias("first_id"), "payload_digest"
    )
    byte_ranges = byte_ranges.agg(F.expr("min(struct(file, offset, length)) as place"))
    references = revisits.selectExpr(
        "page_id", "url", "refers_to as first_id", "payload_digest", "payload_bytes"
    )
    references = lookup(references, byte_ranges, ["first_id", "payload_digest"]).select(
        *references.columns, "place.*"
    )
    resolved = read_records(stage(references, "revisited"), location)
    resolved = resolved.withColumns(
        {"record_type": F.lit(REVISIT), "refers_to": F.col("first_id")}
    )
    columns = ["page_id", "url", *RECORD_SCHEMA.names]
    return responses.select(columns).union(resolved.select(columns))


def read_ranges(
    file: pa.NativeFile,
    offsets: Sequence[int],
    lengths: Sequence[int],
    max_gap: int,
    max_read: int,
) -> Iterator[bytes]:
    """Yield the bytes of each range, coalescing nearby ranges into one read. Ranges must be sorted and may repeat."""
    ends, run_start = [offset + length for offset, length in zip(offsets, lengths)], 0
    for run_end in range(1, len(offsets) + 1):
        start = offsets[run_start]
        if (
            run_end == len(offsets)
            or offsets[run_end] - ends[run_end - 1] > max_gap
            or ends[run_end] - start > max_read
        ):
            data = file.read_at(ends[run_end - 1] - start, start)
            yield from (
                data[offsets[i] - start : ends[i] - start]
                for i in range(run_start, run_end)
            )
            run_start = run_end


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages that duplicate the content of a page with a lower id. Shuffles digests rather than payloads."""
    eligible = payloads.where(
        F.col("page_id").isNotNull() & (F.octet_length("payload") >= min_bytes)
    )
    digests = stage(eligible.drop("payload"), "page-digests")
    canonical = digests.groupBy("content").agg(
        F.expr("min(struct(page_id, url)) as first"), F.count("*").alias("pages")
    )
    duplicates = lookup(
        digests, canonical.where("pages > 1"), ["content"], "inner"
    ).where("page_id > first.page_id")
    revisits = duplicates.selectExpr(
        "page_id", "content", "first.page_id as first_id", "first.url as first_url"
    )
    return stage(revisits.distinct(), "revisits")


def _append_records(
    batch: pa.RecordBatch, file: pa.NativeFile, file_name: str, encoder: Encoder
) -> pa.RecordBatch:
    """Write a batch of records and return their index rows."""
    index_rows, offset = [], file.tell()
    pages = zip(
        *(
            batch[column].to_pylist()
            for column in ("page_id", "url", "first_id", "first_url")
        )
    )
    for (page_id, url, first_id, first_url), payload in zip(
        pages, (value.as_py() for value in batch["payload"])
    ):
        digest = payload_digest(payload)
        if first_id is None:
            record_type = RESPONSE
            record = encoder.response(page_id, url, payload, digest)
        else:
            record_type = REVISIT
            record = encoder.revisit(
                page_id, url, len(payload), digest, first_id, first_url
            )
        index_rows.append(
            (
                page_id,
                url,
                record_type,
                first_id,
                digest,
                len(payload),
                file_name,
                offset,
                len(record),
            )
        )
        offset += file.write(record)
    return _to_record_batch(index_rows, INDEX_SCHEMA)


def _split_by_file(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split sorted index rows at file boundaries, and by cumulative payload size to limit memory use."""
    chunk_ids = np.cumsum(batch["payload_bytes"].to_numpy()) // PAYLOAD_BYTES_PER_BATCH
    return (
        batch[start:end]
        for start, end in runs(
            batch["file"].dictionary_encode().indices.to_numpy() + chunk_ids
        )
    )


def _to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
