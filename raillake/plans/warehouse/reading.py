"""Read a published warehouse, or derive one from raw exports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import cache, partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raillake.operators.joins import lookup
from raillake.plans.quality.rules import get_valid_trips
from raillake.plans.warehouse import star
from raillake.plans.warehouse.model import ENDPOINTS, LINE_KEY, SERVICE_COLUMNS, TABLES
from raillake.runtime import materialize, stage, run_concurrently
from raillake.sources.code_lists import read_code_lists
from raillake.sources.exports import read_exports
from raillake.sources.store import Snapshot, Store


class Warehouse(Protocol):
    """The warehouse read interface used by searches, indicators and models."""

    def table(self, name: str) -> DataFrame:
        """Return one of the six warehouse tables."""

    def services(self, *columns: str, among: Sequence[str] | None = None) -> DataFrame:
        """Return one denormalised row per service with the given columns (default: all). Measures are decimals.

        Spark cannot assume referential integrity, so it does not eliminate joins whose columns are unused.
        Passing ``columns`` skips those joins. ``among`` filters to a few trip ids before any join.
        """


class PublishedWarehouse:
    """A snapshot of the stored tables at one commit."""

    def __init__(self, snapshot: Snapshot):
        self._snapshot = snapshot

    def table(self, name: str) -> DataFrame:
        """Read one of the six warehouse tables."""
        return self._snapshot.read(name)

    def services(self, *columns: str, among: Sequence[str] | None = None) -> DataFrame:
        """Read the services with the requested columns."""
        return self.readable(
            _filter_by_trip_ids(self.table("desserte"), among), *columns
        )

    def readable(self, facts: DataFrame, *columns: str) -> DataFrame:
        """Denormalise ``desserte`` rows by joining the dimensions that hold the requested columns.

        Referential integrity holds, so the joins are inner, which lets Spark broadcast whichever side is small.
        """
        requested_columns = set(columns or SERVICE_COLUMNS)
        df = facts
        if "frequence_semaine" in requested_columns:
            df = df.withColumn("frequence_semaine", F.expr("int(frequence_semaine)"))
        if "nom_source" in requested_columns:
            df = lookup(df, self.table("source_donnees"), ["id_source"], "inner")
        if requested_columns & {*LINE_KEY, "type_train"}:
            df = lookup(df, self.table("ligne"), ["id_ligne"], "inner")
        if "nom_operateur" in requested_columns:
            df = lookup(df, self.table("operateur"), ["id_operateur"], "inner")
        for endpoint in ENDPOINTS:
            code_column = f"pays_{endpoint}"
            name_column = f"nom_pays_{endpoint}"
            if requested_columns & {f"gare_{endpoint}", code_column, name_column}:
                df = lookup(
                    df,
                    star.alias_station_columns(endpoint, self.table("gare")),
                    [f"id_gare_{endpoint}"],
                    "inner",
                )
            if name_column in requested_columns:
                df = lookup(
                    df,
                    self.table("pays").toDF(code_column, name_column),
                    [code_column],
                    "inner",
                )
        return df.selectExpr(*(columns or SERVICE_COLUMNS))


class DerivedWarehouse:
    """The warehouse that loading ``raw_trips`` would publish, computed on demand.

    Denormalised services are built without surrogate keys. Cleaning is the expensive step, so with
    ``many_reads`` it runs once and its result is staged.
    """

    def __init__(
        self,
        raw_trips: DataFrame,
        code_lists: Callable[[], DataFrame],
        many_reads: bool = False,
        run_date: date | None = None,
    ):
        trips = star.to_warehouse_format(
            get_valid_trips(raw_trips.drop("file_name", "exported_at"))
        )
        self._trips = trips = stage(trips, "trips") if many_reads else trips
        self._is_staged = many_reads
        self._code_lists = cache(code_lists)
        self._built: dict[str, DataFrame] = {}
        self._builders = {
            "pays": lambda: star.build_country_dimension(
                star.stops(trips), self._code_lists()
            ),
            "operateur": lambda: star.build_operator_dimension(trips),
            "gare": lambda: star.build_station_dimension(trips),
            "ligne": lambda: star.build_line_dimension(
                star.get_line_types(trips), self.table("operateur")
            ),
            "source_donnees": lambda: star.build_source_dimension(trips, run_date),
            "desserte": self._facts,
        }

    def table(self, name: str) -> DataFrame:
        """Return one of the six warehouse tables, building it on first access."""
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def services(self, *columns: str, among: Sequence[str] | None = None) -> DataFrame:
        """Enrich trips with their line's train type and their country names, if requested."""
        requested_columns, trips = columns or SERVICE_COLUMNS, self._trips
        if "type_train" in requested_columns and among is None and not self._is_staged:
            required_columns = {
                *requested_columns,
                *LINE_KEY,
                "row_id",
                "train_type",
                "pays_origine",
                "pays_destination",
            }
            trips = materialize(
                trips.selectExpr(
                    [name for name in trips.columns if name in required_columns]
                )
            )
        df = _filter_by_trip_ids(trips, among)
        if "type_train" in requested_columns:
            df = lookup(df, star.get_line_types(trips), LINE_KEY)
        for endpoint in ENDPOINTS:
            if f"nom_pays_{endpoint}" in requested_columns:
                df = star.with_country_name(
                    df, self._code_lists(), f"pays_{endpoint}", f"nom_pays_{endpoint}"
                )
        return df.selectExpr(*requested_columns)

    def _facts(self) -> DataFrame:
        dimension_builders = [
            partial(self.table, name) for name in ("ligne", "gare", "source_donnees")
        ]
        run_concurrently(self._trips.sparkSession, dimension_builders)
        return star.build_service_facts(self._trips, self._built)


def _filter_by_trip_ids(df: DataFrame, trip_ids: Sequence[str] | None) -> DataFrame:
    return df if trip_ids is None else df.filter(F.col("trip_id").isin(list(trip_ids)))


def open_warehouse(
    spark: SparkSession,
    location: str,
    many_reads: bool = False,
    run_date: date | None = None,
) -> Warehouse:
    """Open the warehouse published at ``location``, or derive one from the raw exports there."""
    snapshot = Store(spark, location).snapshot()
    if "desserte" in snapshot:
        return PublishedWarehouse(snapshot)
    code_lists = partial(read_code_lists, spark, location)
    return DerivedWarehouse(
        read_exports(spark, location), code_lists, many_reads, run_date
    )


def open_stored_warehouse(spark: SparkSession, location: str) -> PublishedWarehouse:
    """Open the warehouse published at ``location``, or build one in scratch space from its exports."""
    warehouse = open_warehouse(spark, location, many_reads=True)
    if isinstance(warehouse, PublishedWarehouse):
        return warehouse
    with Store(spark).commit() as commit:
        # Request the fact table first so that its dimensions are built concurrently.
        commit.replace_all({name: warehouse.table(name) for name in reversed(TABLES)})
    return PublishedWarehouse(commit)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double, the type that clients expect."""
    decimal_columns = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
