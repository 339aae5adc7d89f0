"""Read rail operators' flat trip exports from CSV files or from their landing table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from raillake.runtime import repartition_small_scan
from raillake.sources.delimited import read_csv_by_name
from raillake.sources.files import Files
from raillake.sources.tables import SCHEMAS, has_table, read_table


def read_csv_exports(
    spark: SparkSession, paths: Sequence[str], line_breaks: bool | None = None
) -> DataFrame:
    """Union CSV files and directories by column name, keeping every trip column as a string.

    Columns may appear in any order, and only ``trip_id`` is required. Unless the files provide them,
    ``row_id`` is generated in file order and ``file_name`` is set to the source file name.

    A file can be split across tasks unless its quoted values span lines. Files are scanned for multiline
    values first, unless ``line_breaks`` specifies whether there are any.
    """
    landing_schema = StructType.fromDDL(SCHEMAS["trip_exports"])
    schema = StructType(
        [column for column in landing_schema if column.name != "exported_at"]
    )
    return read_csv_by_name(
        spark,
        paths,
        schema,
        required=["trip_id"],
        position="row_id",
        file_name="file_name",
        line_breaks=line_breaks,
    )


def read_exports(
    spark: SparkSession, location: str, line_breaks: bool | None = None
) -> DataFrame:
    """Read the ``trip_exports`` table under ``location``, falling back to CSV files.

    CSV files are read from the ``trip_exports`` subdirectory if it exists, so other inputs can share ``location``.
    """
    if has_table(spark, location, "trip_exports"):
        return repartition_small_scan(
            read_table(spark, location, "trip_exports"), "row_id"
        )
    csv_dir = f"{location}/trip_exports"
    return read_csv_exports(
        spark,
        [csv_dir if Files(spark, location).exists(csv_dir) else location],
        line_breaks,
    )
