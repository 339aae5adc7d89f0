"""Graph analysis of multi-leg journeys. Schedules and frequencies are ignored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raillake.operators.graph import cheapest_paths, connected_components
from raillake.plans.serving.indicators import is_day
from raillake.plans.warehouse.model import STATION_KEY, STATION_PAIR_KEY
from raillake.plans.warehouse.star import with_station_ids
from raillake.runtime import stage

LINK_COLUMNS = (*STATION_PAIR_KEY, "service_type", "emission_totale_gco2e")
ALL_TRAINS, DAY_TRAINS = 0, 1


def build_direct_links(services: DataFrame, station_dim: DataFrame) -> DataFrame:
    """Aggregate services into one directed link per ``src`` and ``dst`` station pair.

    ``cost`` is the lowest known, non-negative emission in hundredths of a gram, so sums are exact.
    """
    emission = F.col("emission_totale_gco2e")
    links = services.groupBy(*STATION_PAIR_KEY).agg(
        F.count("*").alias("services"),
        F.bool_or(is_day()).alias("by_day"),
        (F.min(F.when(emission >= 0, emission)) * 100).cast("bigint").alias("cost"),
    )
    links_with_ids = with_station_ids(links, station_dim).selectExpr(
        "id_gare_origine as src",
        "id_gare_destination as dst",
        "services",
        "by_day",
        "cost",
    )
    return stage(links_with_ids, "links")


def _explode_layers(df: DataFrame) -> DataFrame:
    return df.withColumn("layer", F.explode(F.lit([ALL_TRAINS, DAY_TRAINS])))


def _build_layered_links(links: DataFrame) -> DataFrame:
    return _explode_layers(links).filter(
        (F.col("layer") == ALL_TRAINS) | F.col("by_day")
    )


def _pivot_layers_by_station(
    station_dim: DataFrame, layer_results: DataFrame, *columns: str
) -> DataFrame:
    """Pivot to one row per station, with each column for all trains and, prefixed ``day_``, for day trains."""

    def get_layer_value(layer: int, column: str) -> Column:
        return F.max(F.when(F.col("layer") == layer, F.col(column)))

    pivoted = layer_results.groupBy(F.col("node").alias("id_gare")).agg(
        *(get_layer_value(ALL_TRAINS, column).alias(column) for column in columns),
        *(
            get_layer_value(DAY_TRAINS, column).alias(f"day_{column}")
            for column in columns
        ),
    )
    return station_dim.join(pivoted, "id_gare", "left").drop("id_gare")


def find_busiest_station(links: DataFrame) -> DataFrame:
    """Return the ``node`` with the most departing services, breaking ties by lowest id."""
    departures = links.groupBy(F.col("src").alias("node")).agg(
        F.sum("services").alias("services")
    )
    return departures.orderBy(F.desc("services"), "node").limit(1).select("node")


def find_station_components(station_dim: DataFrame, links: DataFrame) -> DataFrame:
    """Find each station's connected component, with and without night trains."""
    nodes = _explode_layers(station_dim.select(F.col("id_gare").alias("node")))
    components = connected_components(
        nodes, _build_layered_links(links)
    ).withColumnRenamed("size", "component_size")
    return _pivot_layers_by_station(
        station_dim, components, "component", "component_size"
    )


def compute_reachability(
    station_dim: DataFrame, links: DataFrame, source: DataFrame
) -> DataFrame:
    """Compute the fewest legs from ``source`` to each station, with and without night trains."""
    paths = cheapest_paths(
        _explode_layers(source),
        _build_layered_links(links).withColumn("cost", F.lit(0)),
    )
    needs_night = F.isnotnull("legs") & F.isnull("day_legs")
    return _pivot_layers_by_station(station_dim, paths, "legs").withColumn(
        "needs_night", needs_night
    )


def find_lowest_emission_journeys(
    station_dim: DataFrame, links: DataFrame, source: DataFrame
) -> DataFrame:
    """Return the emissions and legs of the lowest-emission journey to each station reachable from ``source``."""
    layer = F.lit(ALL_TRAINS)
    weighted_links = links.filter("cost is not null").withColumn("layer", layer)
    paths = cheapest_paths(source.withColumn("layer", layer), weighted_links)
    return station_dim.join(
        paths.withColumnRenamed("node", "id_gare"), "id_gare"
    ).select(*STATION_KEY, (F.col("cost") / 100).alias("total_gco2e"), "legs")
