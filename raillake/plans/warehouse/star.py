"""Build the star schema's dimension and fact tables from valid trips.

The builders expect trips as returned by :func:`to_warehouse_format`. Surrogate keys start at 1 in
order of first appearance, so they do not depend on the input's physical layout. Given the
``existing`` rows of a dimension, a builder returns only new members, numbered after the highest key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raillake.operators.joins import lookup
from raillake.operators.ranking import with_row_number
from raillake.plans.warehouse.model import ENDPOINTS, LINE_KEY, STATION_KEY, TABLES
from raillake.sources.code_lists import get_code_list

_COLUMN_RENAMES = {
    "agency_name": "nom_operateur",
    "route_name": "nom_ligne",
    "origin_stop_name": "gare_origine",
    "origin_country": "pays_origine",
    "destination_stop_name": "gare_destination",
    "destination_country": "pays_destination",
    "departure_time": "heure_depart",
    "arrival_time": "heure_arrivee",
    "duration_h": "duree_h",
    "total_emission_gco2e": "emission_totale_gco2e",
    "frequency_per_week": "frequence_semaine",
    "source_dataset": "nom_source",
}


def to_warehouse_format(trips: DataFrame) -> DataFrame:
    """Apply the warehouse's column names and rounding rules to valid trips.

    Measures are rounded to two decimal places, half away from zero, and frequencies half-even to whole days.
    ``train_type`` keeps its per-trip value; the warehouse stores one ``type_train`` per line.
    """
    column_types = TABLES["desserte"].columns
    # Spark may evaluate these casts on rows that a later filter removes, so overflow must not raise.
    rounded = {
        name: F.col(name).try_cast(dtype)
        for name, dtype in column_types.items()
        if "decimal" in dtype
    }
    rounded["frequence_semaine"] = F.rint("frequence_semaine").try_cast("int")
    return trips.withColumnsRenamed(_COLUMN_RENAMES).withColumns(rounded)


def stops(trips: DataFrame) -> DataFrame:
    """Unpivot each trip into two rows: its origin (``end`` 0) and its destination (``end`` 1)."""
    stack_args = ", ".join(
        f"{index}, gare_{endpoint}, pays_{endpoint}"
        for index, endpoint in enumerate(ENDPOINTS)
    )
    return trips.selectExpr(
        "row_id", f"stack(2, {stack_args}) as (end, nom_gare, code_pays)"
    )


def _assign_surrogate_keys(
    table: str,
    members: DataFrame,
    order_by: Sequence[Column | str],
    existing: DataFrame | None,
) -> DataFrame:
    schema = TABLES[table]
    if existing is None:
        return schema.conform(with_row_number(members, order_by, schema.key))
    new_members = with_row_number(
        members.join(existing, list(schema.unique), "anti"), order_by, schema.key
    )
    max_key = F.zeroifnull(existing.agg(F.max(schema.key)).scalar())
    return schema.conform(
        new_members.withColumn(schema.key, F.col(schema.key) + max_key)
    )


def build_country_dimension(
    locations: DataFrame, code_lists: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Build ``pays`` from :func:`stops` or :func:`build_station_dimension`. Unmapped names default to the code."""
    codes = locations.select("code_pays").distinct()
    if existing is not None:
        codes = codes.join(existing, "code_pays", "anti")
    return with_country_name(codes, code_lists, "code_pays", "nom_pays")


def with_country_name(
    df: DataFrame, code_lists: DataFrame, code_column: str, name_column: str
) -> DataFrame:
    """Add ``name_column`` with the country name for ``code_column``, falling back to the code."""
    country_names = get_code_list(code_lists, "country", code_column, name_column)
    return lookup(df, country_names, [code_column]).withColumn(
        name_column, F.coalesce(name_column, code_column)
    )


def build_operator_dimension(
    trips: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Build ``operateur`` with one row per operator name, deduplicated by exact match."""
    members = trips.groupBy("nom_operateur").agg(F.min("row_id").alias("first_row"))
    return _assign_surrogate_keys("operateur", members, ["first_row"], existing)


def build_station_dimension(
    trips: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Build ``gare`` with one row per name and country. Origins are numbered before destination-only stations."""
    first_origin_row = F.min(F.when(F.col("end") == 0, F.col("row_id")))
    members = (
        stops(trips)
        .groupBy(*STATION_KEY)
        .agg(first_origin_row.alias("as_origin"), F.min("row_id").alias("first_row"))
    )
    return _assign_surrogate_keys(
        "gare", members, [F.asc_nulls_last("as_origin"), "first_row"], existing
    )


def get_line_types(trips: DataFrame) -> DataFrame:
    """Return the ``type_train`` and ``first_row`` of the first trip for each route name and operator."""
    return trips.groupBy(*LINE_KEY).agg(
        F.min_by("train_type", "row_id").alias("type_train"),
        F.min("row_id").alias("first_row"),
    )


def build_line_dimension(
    line_types: DataFrame, operators: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Build ``ligne`` with one row per route name and operator, from the output of :func:`get_line_types`."""
    members = lookup(line_types, operators, ["nom_operateur"])
    return _assign_surrogate_keys("ligne", members, ["first_row"], existing)


def build_source_dimension(
    trips: DataFrame, run_date: date | None = None, existing: DataFrame | None = None
) -> DataFrame:
    """Build ``source_donnees`` with one row per source dataset, dated ``run_date`` (default: today)."""
    members = trips.groupBy("nom_source").agg(
        F.min("row_id").alias("first_row"),
        F.lit(run_date or date.today()).alias("date_extraction"),
    )
    return _assign_surrogate_keys("source_donnees", members, ["first_row"], existing)


def alias_station_columns(endpoint: str, stations: DataFrame) -> DataFrame:
    """Rename the station dimension's columns for the given endpoint (origin or destination)."""
    return stations.select("id_gare", *STATION_KEY).toDF(
        f"id_gare_{endpoint}", f"gare_{endpoint}", f"pays_{endpoint}"
    )


def with_station_ids(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add origin and destination station ids by joining on station name and country."""
    for endpoint in ENDPOINTS:
        df = lookup(
            df,
            alias_station_columns(endpoint, stations),
            [f"gare_{endpoint}", f"pays_{endpoint}"],
        )
    return df


def build_service_facts(
    trips: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Build ``desserte`` with one row per trip and foreign keys to its line, stations and source.

    The joins are outer, so a missing dimension row leaves an orphan instead of dropping the service.
    """
    lines_with_operators = lookup(
        dimensions["ligne"], dimensions["operateur"], ["id_operateur"]
    )
    df = lookup(trips, dimensions["source_donnees"], ["nom_source"])
    df = lookup(df, lines_with_operators, LINE_KEY)
    return TABLES["desserte"].conform(with_station_ids(df, dimensions["gare"]))


def find_line_type_conflicts(trips: DataFrame) -> DataFrame:
    """Find lines with multiple train types and count the trips whose type is overridden by the line's."""
    counts_by_type = trips.groupBy(*LINE_KEY, "train_type").agg(
        F.count("*").alias("trips"), F.min("row_id").alias("first_row")
    )
    return (
        counts_by_type.groupBy(*LINE_KEY)
        .agg(
            F.min_by("train_type", "first_row").alias("type_train"),
            F.count("*").alias("nb_types"),
            F.sum("trips").alias("nb_dessertes"),
            (F.sum("trips") - F.min_by("trips", "first_row")).alias("nb_relabelled"),
            F.min_by("train_type", F.struct(-F.col("trips"), "train_type")).alias(
                "commonest_type"
            ),
        )
        .filter("nb_types > 1")
    )
