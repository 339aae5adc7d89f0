"""Manually maintained lookup tables: ``country``, ``brand``, ``emission`` and ``foreign_station``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from raillake.sources.delimited import read_csv_by_name
from raillake.sources.files import Files
from raillake.sources.tables import SCHEMAS, read_table


def read_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``list_name``, ``code`` and ``mapped`` from ``code_lists.csv`` or the Parquet table."""
    csv_path = f"{data_dir}/code_lists.csv"
    if not Files(spark, data_dir).exists(csv_path):
        return read_table(spark, data_dir, "code_lists")
    schema = StructType.fromDDL(SCHEMAS["code_lists"])
    code_lists = read_csv_by_name(spark, [csv_path], schema, required=schema.names)
    if (
        duplicate := code_lists.groupBy("list_name", "code")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(
            f"{csv_path} has {duplicate.code!r} more than once in list {duplicate.list_name}"
        )
    return code_lists


def get_code_list(
    code_lists: DataFrame, list_name: str, code_column: str, value_column: str
) -> DataFrame:
    """Return one code list as a two-column lookup table with the given column names."""
    entries = code_lists.filter(code_lists.list_name == list_name)
    return entries.select("code", "mapped").toDF(code_column, value_column)
