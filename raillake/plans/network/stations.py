"""Direct service metrics per station and per station pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raillake.plans.serving.indicators import is_day, is_night
from raillake.plans.warehouse.model import ENDPOINTS, STATION_KEY, STATION_PAIR_KEY


def compare_day_night_corridors(services: DataFrame) -> DataFrame:
    """Compare direct day and night services for each station pair with a night train in either direction."""
    endpoints = [
        F.struct(F.col(f"gare_{end}").alias("gare"), F.col(f"pays_{end}").alias("pays"))
        for end in ENDPOINTS
    ]
    corridor_key = [
        station[field].alias(f"{field}_{side}")
        for side, station in (("a", F.least(*endpoints)), ("b", F.greatest(*endpoints)))
        for field in ("gare", "pays")
    ]
    duration_hours = F.col("duree_h").cast("double")
    return (
        services.groupBy(corridor_key)
        .agg(
            F.count_if(is_night()).alias("nb_nuit"),
            F.count_if(is_day()).alias("nb_jour"),
            F.min(F.when(is_night(), duration_hours)).alias("fastest_nuit_h"),
            F.min(F.when(is_day(), duration_hours)).alias("fastest_jour_h"),
        )
        .filter("nb_nuit > 0")
        .withColumn("night_only", F.col("nb_jour") == 0)
    )


def compute_service_levels(
    services: DataFrame, min_weekly_departures: int = 7
) -> DataFrame:
    """Count departures, arrivals and direct destinations per station, and flag underserved stations."""
    links = services.groupBy(*STATION_PAIR_KEY).agg(
        F.count("*").alias("services"),
        F.count_if(is_night()).alias("by_night"),
        F.zeroifnull(F.sum("frequence_semaine")).alias("weekly"),
    )
    endpoint_metrics = links.selectExpr(
        """stack(2,
            gare_origine,     pays_origine,     services, 0L,       by_night, 1L, weekly,
            gare_destination, pays_destination, 0L,       services, 0L,       0L, 0L
        ) as (nom_gare, code_pays, departures, arrivals, night_departures, destinations, weekly_departures)"""
    )
    aggregations = [
        F.sum(name).alias(name)
        for name in endpoint_metrics.columns
        if name not in STATION_KEY
    ]
    return (
        endpoint_metrics.groupBy(*STATION_KEY)
        .agg(*aggregations)
        .withColumn("underserved", F.col("weekly_departures") < min_weekly_departures)
    )
