"""Entry points for network analysis. ``location`` holds a published warehouse or raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raillake.plans.network import journeys, stations
from raillake.plans.warehouse.model import STATION_PAIR_KEY
from raillake.plans.warehouse.reading import open_warehouse


def day_night_corridors(spark: SparkSession, location: str) -> DataFrame:
    """Compare direct day and night services for each station pair linked by a night train."""
    services = open_warehouse(spark, location).services(
        *STATION_PAIR_KEY, "service_type", "duree_h"
    )
    return stations.compare_day_night_corridors(services)


def station_service_levels(
    spark: SparkSession, location: str, min_weekly_departures: int = 7
) -> DataFrame:
    """Compute service levels per station and flag stations with too few weekly departures."""
    services = open_warehouse(spark, location).services(
        *STATION_PAIR_KEY, "service_type", "frequence_semaine"
    )
    return stations.compute_service_levels(services, min_weekly_departures)


def _load_network(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    warehouse = open_warehouse(spark, location, many_reads=True)
    station_dim = warehouse.table("gare")
    return station_dim, journeys.build_direct_links(
        warehouse.services(*journeys.LINK_COLUMNS), station_dim
    )


def network_components(spark: SparkSession, location: str) -> DataFrame:
    """Find the connected components of the network, with and without night trains."""
    return journeys.find_station_components(*_load_network(spark, location))


def hub_reachability(spark: SparkSession, location: str) -> DataFrame:
    """Compute the fewest legs from the busiest station to each station, with and without night trains."""
    station_dim, links = _load_network(spark, location)
    return journeys.compute_reachability(
        station_dim, links, journeys.find_busiest_station(links)
    )


def lowest_emission_journeys(spark: SparkSession, location: str) -> DataFrame:
    """Find the lowest-emission journey from the busiest station to each reachable station."""
    station_dim, links = _load_network(spark, location)
    return journeys.find_lowest_emission_journeys(
        station_dim, links, journeys.find_busiest_station(links)
    )
