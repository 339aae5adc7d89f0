"""Read CSV files with differing headers by column name, and export CSV losslessly."""

from __future__ import annotations

import csv
import io
from collections.abc import Collection, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from raillake.operators.joins import lookup, union_all
from raillake.operators.ranking import with_row_number
from raillake.runtime import stage

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the value.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?+'
_COMPLETE_RECORD_PATTERN = rf"\A\x{{FEFF}}?+{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B'))"


class LayoutError(ValueError):
    """Raised when a file or a required column is missing."""


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write CSV files to a new directory, encoding nulls as empty fields and empty strings as ``""``."""
    df.write.options(**_CSV_OPTIONS).csv(output_dir)


def read_written_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read the output of :func:`write_csv`, distinguishing empty strings from nulls."""
    # Empty fields are always read as null. Setting a different null marker stops "" from becoming null too.
    options = {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "nullValue": "\uffff\uffff",
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(list(paths))


def read_csv_by_name(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    required: Collection[str] = (),
    aliases: Mapping[str, str] | None = None,
    position: str | None = None,
    file_name: str | None = None,
    line_breaks: bool | None = True,
) -> DataFrame:
    """Read CSV files and directories whose headers may differ, matching columns to ``schema`` by name.

    Every field is read as a string and cast to its declared type, without schema inference. Empty
    fields, failed casts and columns missing from a file become null. Extra columns are ignored.

    :param required: columns that every file must have.
    :param aliases: mapping of alternative header names to schema column names.
    :param position: the row order column. Unless every file contains it, rows are numbered
        by file path and then by position within the file.
    :param file_name: a column populated with the source file name for files that do not contain it.
    :param line_breaks: whether quoted values may span lines. Multiline files cannot be split across tasks.
        ``None`` detects this per file, at the cost of an extra distributed scan.
    """
    headers_df = stage(_read_headers(spark, paths), "csv-headers")
    layouts = (
        headers_df.groupBy("layout", "header")
        .agg(F.min("_file").alias("example"))
        .collect()
    )
    if not layouts:
        raise LayoutError(f"No CSV file with a header in {', '.join(paths)}")
    mappings = {}
    for layout, header, example_file in layouts:
        column_map = {
            (aliases or {}).get(name, name): f"_{index}"
            for index, name in reversed(list(enumerate(header)))
        }
        if missing_columns := [name for name in required if name not in column_map]:
            raise LayoutError(
                f"{example_file} lacks the required column(s) {', '.join(missing_columns)}"
            )
        mappings[layout] = {file_name: "_name", **column_map}

    scan = partial(_fields, spark, paths, max(len(layout.header) for layout in layouts))
    if line_breaks is None and (multiline_files := _find_multiline_files(spark, paths)):
        # Spark prunes its file list using the path filter, so each scan opens only the matching files.
        is_multiline = F.col("_file").isin(multiline_files)
        raw_df = union_all(
            [scan(True).filter(is_multiline), scan(False).filter(~is_multiline)]
        )
    else:
        raw_df = scan(bool(line_breaks))
    raw_df = (
        lookup(raw_df, headers_df, ["_file"])
        if len(layouts) > 1
        else raw_df.withColumn("layout", F.lit(*mappings))
    )
    cast_exprs = []
    for column in schema:
        cases = " ".join(
            f"when {layout} then {mapping.get(column.name, 'null')}"
            for layout, mapping in mappings.items()
        )
        cast_exprs.append(
            f"try_cast(case layout {cases} end as {column.dataType.simpleString()}) as {column.name}"
        )
    typed_df = raw_df.selectExpr(*cast_exprs, "_file", "_block", "_line")
    if position and not all(position in mapping for mapping in mappings.values()):
        typed_df = with_row_number(
            typed_df.drop(position), ["_file", "_block", "_line"], position
        )
    return typed_df.select(schema.names)


def _read_headers(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return each non-empty file's ``header`` and its hash, ``layout``. Tasks read only the start of each file."""

    @F.arrow_udf("array<string>")
    def header_udf(uris: pa.Array) -> pa.Array:
        return pa.array(
            map(_read_first_record, uris.to_pylist()), pa.list_(pa.string())
        )

    df = spark.read.format("binaryFile").load(list(paths), recursiveFileLookup=True)
    df = df.selectExpr("_metadata.file_path as _file").withColumn(
        "header", header_udf.asNondeterministic()("_file")
    )
    return df.filter("header is not null").withColumn(
        "layout", F.xxhash64(F.to_json("header"))
    )


def _read_first_record(uri: str) -> list[str] | None:
    fs, path = FileSystem.from_uri(uri)
    with io.TextIOWrapper(
        fs.open_input_stream(path), "utf-8-sig", "replace", newline=""
    ) as stream:
        records = ([name.strip() for name in record] for record in csv.reader(stream))
        return next(filter(any, records), None)


def _find_multiline_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return files that may have multiline records: a line has a quoted value that does not end at a field boundary."""
    lines_df = spark.read.text(list(paths), recursiveFileLookup=True)
    incomplete_df = lines_df.filter(
        F.col("value").contains('"') & ~F.col("value").rlike(_COMPLETE_RECORD_PATTERN)
    )
    return [
        path
        for (path,) in incomplete_df.select("_metadata.file_path").distinct().collect()
    ]


def _fields(
    spark: SparkSession, paths: Sequence[str], width: int, line_breaks: bool
) -> DataFrame:
    """Read all files in one scan, with positional column names and source metadata for each row."""
    reader = spark.read.schema(", ".join(f"_{index} string" for index in range(width)))
    raw_df = reader.options(
        **_CSV_OPTIONS, multiLine=line_breaks, recursiveFileLookup=True
    ).csv(list(paths))
    return raw_df.selectExpr(
        "*",
        f"{_FILE_NAME_EXPR} as _name",
        "_metadata.file_path as _file",
        "_metadata.file_block_start as _block",
        "monotonically_increasing_id() as _line",
    )
