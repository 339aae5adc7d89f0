"""Read a GTFS feed from a zip archive, a directory of CSV files or raw Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from raillake.runtime import run_concurrently
from raillake.sources.archives import unzip
from raillake.sources.delimited import LayoutError, read_csv_by_name
from raillake.sources.files import Files
from raillake.sources.store import Store
from raillake.sources.tables import (
    REISSUED_GTFS_TABLES,
    SCHEMAS,
    WEEKDAYS,
    has_table,
    read_table,
)

# Columns required to extract trips.
REQUIRED_COLUMNS = {
    "agency": ["agency_id"],
    "routes": ["route_id", "agency_id", "route_type"],
    "trips": ["trip_id", "route_id", "service_id"],
    "stops": ["stop_id", "stop_name", "stop_lat", "stop_lon"],
    "stop_times": [
        "trip_id",
        "stop_sequence",
        "stop_id",
        "arrival_time",
        "departure_time",
    ],
    "calendar_dates": ["service_id", "service_date", "exception_type"],
    "calendar": ["service_id", *WEEKDAYS, "start_date", "end_date"],
}


class GtfsFeed(NamedTuple):
    """The six tables of a GTFS feed. IDs are strings, so ``0410`` and ``410`` are distinct."""

    agency: DataFrame
    routes: DataFrame
    trips: DataFrame
    stops: DataFrame
    stop_times: DataFrame
    calendar_dates: DataFrame


GTFS_TABLES = tuple(f"gtfs_{table}" for table in GtfsFeed._fields)
GTFS_FILES = tuple(f"{table}.txt" for table in GtfsFeed._fields)


def read_gtfs(spark: SparkSession, location: str) -> GtfsFeed:
    """Read the feed at ``location``: raw Parquet tables, an ingested feed, or a bundle."""
    if location.lower().endswith(".zip"):
        return read_gtfs_bundle(spark, location)
    if has_table(spark, location, "gtfs_trips"):
        return GtfsFeed(*(read_table(spark, location, table) for table in GTFS_TABLES))
    if "gtfs_trips" in (snapshot := Store(spark, location).snapshot()):
        return GtfsFeed(*map(snapshot.read, GTFS_TABLES))
    return read_gtfs_bundle(spark, location)


def read_next_gtfs(spark: SparkSession, data_dir: str) -> GtfsFeed:
    """Read the next version of the feed from the raw tables in ``data_dir``."""
    updated_tables = {
        table: read_table(spark, data_dir, f"gtfs_next_{table}")
        for table in REISSUED_GTFS_TABLES
    }
    return read_gtfs(spark, data_dir)._replace(**updated_tables)


def read_gtfs_bundle(
    spark: SparkSession, bundle: str, line_breaks: bool = False
) -> GtfsFeed:
    """Read the six GTFS files, such as ``agency.txt``, from a zip archive or a directory.

    In a directory, each may itself be a directory of part files. Trips are numbered in file order unless
    they have a ``line_no`` column. Raises :class:`LayoutError` if a file or a required column is missing.
    """
    return GtfsFeed(**_read_parts(spark, bundle, GtfsFeed._fields, line_breaks))


def read_gtfs_calendars(spark: SparkSession, location: str) -> list[DataFrame]:
    """Read the weekly service calendar and its date exceptions from raw Parquet tables or a bundle."""
    tables = ("calendar", "calendar_dates")
    if not location.lower().endswith(".zip") and has_table(
        spark, location, "gtfs_calendar"
    ):
        return [read_table(spark, location, f"gtfs_{table}") for table in tables]
    return list(_read_parts(spark, location, tables).values())


def _read_parts(
    spark: SparkSession, bundle: str, tables: Sequence[str], line_breaks: bool = False
) -> Mapping[str, DataFrame]:
    file_names = [f"{table}.txt" for table in tables]
    if bundle.lower().endswith(".zip"):
        paths = unzip(spark, bundle, file_names)
    else:
        paths = {
            name: f"{bundle}/{name}" for name in Files(spark, bundle).names(bundle)
        }
    if missing_files := [name for name in file_names if name not in paths]:
        raise LayoutError(f"The GTFS bundle {bundle} lacks {', '.join(missing_files)}")

    def read_gtfs_table(table: str) -> DataFrame:
        return read_csv_by_name(
            spark,
            [paths[f"{table}.txt"]],
            schemas[table],
            required=REQUIRED_COLUMNS[table],
            aliases={"date": "service_date"},
            position="line_no" if table == "trips" else None,
            line_breaks=line_breaks,
        )

    schemas = {table: StructType.fromDDL(SCHEMAS[f"gtfs_{table}"]) for table in tables}
    return dict(
        zip(
            tables,
            run_concurrently(
                spark, [partial(read_gtfs_table, table) for table in tables]
            ),
        )
    )
