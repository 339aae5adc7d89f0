"""Data quality checks to run on a GTFS feed before it is used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raillake.functions.clock import parse_compact_date, is_gtfs_time
from raillake.functions.geo import is_position
from raillake.operators.joins import union_all
from raillake.sources.gtfs import GtfsFeed


def _aggregate_checks(df: DataFrame, **checks: Column) -> DataFrame:
    """Sum each check expression over ``df`` and return one row per check with its violation count."""
    totals = (
        F.zeroifnull(F.sum(expr.cast("bigint"))).alias(name)
        for name, expr in checks.items()
    )
    return df.agg(*totals).unpivot([], list(checks), "check_name", "violations")


def _count_orphan_rows(
    check_name: str, child: DataFrame, parent: DataFrame, key: str
) -> DataFrame:
    """Count child rows with no matching parent. Pre-aggregation reduces a hot or null key to one row in the join."""
    orphan_counts = (
        child.groupBy(key).count().join(parent.select(key).distinct(), key, "anti")
    )
    return _aggregate_checks(orphan_counts, **{check_name: F.col("count")})


def _check_trip_call_consistency(feed: GtfsFeed) -> DataFrame:
    has_invalid_time = ~is_gtfs_time(F.col("arrival_time")) | ~is_gtfs_time(
        F.col("departure_time")
    )
    stop_time_counts = feed.stop_times.groupBy("trip_id").agg(
        F.count("*").alias("calls"),
        F.count_distinct(F.struct("stop_sequence")).alias("distinct_calls"),
        F.count_if(has_invalid_time).alias("bad_times"),
    )
    trip_counts = feed.trips.groupBy("trip_id").agg(F.count("*").alias("listings"))
    return _aggregate_checks(
        trip_counts.join(stop_time_counts, "trip_id", "full"),
        trip_without_calls=F.when(F.isnull("calls"), F.col("listings")),
        trip_repeated=F.col("listings") - 1,
        call_unknown_trip=F.when(F.isnull("listings"), F.col("calls")),
        call_repeated=F.col("calls") - F.col("distinct_calls"),
        call_bad_time=F.col("bad_times"),
    )


def find_code_list_gaps(rail_trips: DataFrame) -> DataFrame:
    """Return brands with no train type and train types with no emission factor, with their trip counts."""
    is_unmapped_brand = F.isnull("train_type")
    return (
        rail_trips.filter("emission_gco2e_pkm is null")
        .groupBy(
            F.when(is_unmapped_brand, "brand").otherwise("emission").alias("list_name"),
            F.coalesce("train_type", "brand_code").alias("code"),
        )
        .agg(
            F.count("*").alias("nb_trips"),
            F.min_by("trip_id", "line_no").alias("first_trip_id"),
        )
    )


def count_feed_violations(feed: GtfsFeed) -> DataFrame:
    """Count violations per check, covering referential integrity, duplicate keys and invalid values."""
    has_invalid_date = parse_compact_date(F.col("service_date")).isNull()
    return union_all(
        [
            _count_orphan_rows(
                "route_unknown_agency", feed.routes, feed.agency, "agency_id"
            ),
            _count_orphan_rows(
                "trip_unknown_route", feed.trips, feed.routes, "route_id"
            ),
            _count_orphan_rows(
                "trip_unknown_service", feed.trips, feed.calendar_dates, "service_id"
            ),
            _count_orphan_rows(
                "call_unknown_stop", feed.stop_times, feed.stops, "stop_id"
            ),
            _check_trip_call_consistency(feed),
            _aggregate_checks(feed.calendar_dates, date_invalid=has_invalid_date),
            _aggregate_checks(
                feed.stops,
                stop_bad_position=~is_position(F.col("stop_lat"), F.col("stop_lon")),
            ),
        ]
    )
