"""Job entry points for the GTFS and night-train timetable feeds.

``data_dir`` contains the raw tables. ``gtfs_location`` and ``night_location`` point to a feed stored
elsewhere or in its published format. Jobs that persist results write to the store at ``output``, which
defaults to a new scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raillake.operators.profile import column_census
from raillake.plans.feeds import combined, gtfs, night
from raillake.plans.feeds.calendar import calendar_frequency
from raillake.plans.feeds.gtfs_checks import find_code_list_gaps, count_feed_violations
from raillake.plans.quality.cleaning import compute_quality_metrics, flag_rejected_rows
from raillake.runtime import run_concurrently
from raillake.sources.code_lists import read_code_lists
from raillake.sources.exports import read_exports
from raillake.sources.gtfs import (
    GTFS_TABLES,
    read_gtfs,
    read_gtfs_bundle,
    read_gtfs_calendars,
)
from raillake.sources.night import read_night_documents
from raillake.sources.store import Store
from raillake.sources.tables import TRIP_COLUMNS


def _build_extractors(
    spark: SparkSession, data_dir: str
) -> dict[str, combined.Extractor]:
    """Return the trip extractor for each feed, in order of precedence."""
    return {
        "gtfs": lambda: gtfs.flat_trips(
            read_gtfs(spark, data_dir), read_code_lists(spark, data_dir)
        ),
        "night": lambda: night.flat_trips(read_night_documents(spark, data_dir)),
    }


def ingest_gtfs_bundle(
    spark: SparkSession,
    bundle: str,
    output: str | None = None,
    line_breaks: bool = False,
) -> DataFrame:
    """Ingest a GTFS zip archive or directory into six typed tables and return a profile of each column.

    GTFS does not allow line breaks within values. Set ``line_breaks`` if the bundle contains multiline values.
    """
    feed = read_gtfs_bundle(spark, bundle, line_breaks)
    with Store(spark, output).commit() as commit:
        stored_tables = commit.replace_all(dict(zip(GTFS_TABLES, feed)))
    return column_census(stored_tables).drop("total")


def gtfs_feed_validation(spark: SparkSession, gtfs_location: str) -> DataFrame:
    """Count referential integrity violations, duplicate keys and invalid values in a GTFS feed."""
    return count_feed_violations(read_gtfs(spark, gtfs_location))


def gtfs_rail_trips(
    spark: SparkSession, data_dir: str, gtfs_location: str | None = None
) -> DataFrame:
    """List the feed's rail trips with the brand, train type and emission factor derived from their IDs."""
    feed = read_gtfs(spark, gtfs_location or data_dir)
    return gtfs.rail_trips(feed, read_code_lists(spark, data_dir))


def gtfs_code_list_gaps(
    spark: SparkSession, data_dir: str, gtfs_location: str | None = None
) -> DataFrame:
    """List codes missing from the manually maintained code lists.

    Trips with an unmapped brand are never loaded into the warehouse.
    """
    return find_code_list_gaps(gtfs_rail_trips(spark, data_dir, gtfs_location))


def gtfs_trip_endpoints(spark: SparkSession, gtfs_location: str) -> DataFrame:
    """Derive each rail trip's origin and destination from its stop times."""
    return gtfs.trip_endpoints(read_gtfs(spark, gtfs_location))


def gtfs_service_frequency(spark: SparkSession, gtfs_location: str) -> DataFrame:
    """Compute each service's operating days per week from ``calendar_dates``."""
    return gtfs.service_frequency(read_gtfs(spark, gtfs_location).calendar_dates)


def gtfs_calendar_frequency(spark: SparkSession, gtfs_location: str) -> DataFrame:
    """Compute each service's operating days per week from weekday flags, date ranges and exceptions."""
    return calendar_frequency(*read_gtfs_calendars(spark, gtfs_location))


def gtfs_dropped_trips(spark: SparkSession, gtfs_location: str) -> DataFrame:
    """List the trips dropped during extraction, with their rejection reasons."""
    return gtfs.dropped_trips(read_gtfs(spark, gtfs_location))


def gtfs_extract(
    spark: SparkSession,
    data_dir: str,
    gtfs_location: str | None = None,
    output: str | None = None,
    agency_name: str = "National",
    source_dataset: str = "gtfs",
) -> DataFrame:
    """Write flattened rail trips to ``gtfs_trips_flat`` and export them as CSV to ``gtfs_trips_csv``."""
    feed = read_gtfs(spark, gtfs_location or data_dir)
    code_lists = read_code_lists(spark, data_dir)
    with Store(spark, output).commit() as commit:
        trips = commit.replace(
            "gtfs_trips_flat",
            gtfs.flat_trips(feed, code_lists, agency_name, source_dataset),
        )
        commit.export_csv("gtfs_trips_csv", trips.select(*TRIP_COLUMNS))
    return trips


def gtfs_cross_border_routes(
    spark: SparkSession, data_dir: str, gtfs_location: str | None = None
) -> DataFrame:
    """List the routes that end abroad, with their foreign terminus."""
    feed = read_gtfs(spark, gtfs_location or data_dir)
    return gtfs.cross_border_routes(
        gtfs.flat_trips(feed, read_code_lists(spark, data_dir))
    )


def night_records(
    spark: SparkSession, night_location: str, output: str | None = None
) -> DataFrame:
    """Write the current record for each key to ``night_records`` and quarantine malformed documents."""
    documents = read_night_documents(spark, night_location)
    return _store_with_quarantine(
        Store(spark, output),
        "night_records",
        night.current_records(documents),
        documents,
    )


def night_extract(
    spark: SparkSession, night_location: str, output: str | None = None
) -> DataFrame:
    """Write flattened night-train trips to ``night_trips_flat`` and quarantine malformed documents."""
    documents = read_night_documents(spark, night_location)
    return _store_with_quarantine(
        Store(spark, output), "night_trips_flat", night.flat_trips(documents), documents
    )


def _store_with_quarantine(
    store: Store, table_name: str, df: DataFrame, documents: DataFrame
) -> DataFrame:
    with store.commit() as commit:
        stored_tables = commit.replace_all(
            {table_name: df, night.UNREADABLE: night.unreadable_documents(documents)}
        )
    return stored_tables[table_name]


def night_trip_screening(spark: SparkSession, night_location: str) -> DataFrame:
    """Return the validation outcome of each night-train record, including any rejection reason."""
    trips = night.screened_trips(read_night_documents(spark, night_location))
    return trips.select("record_key", "doc_id", "outcome")


def night_frequency_text(spark: SparkSession, night_location: str) -> DataFrame:
    """Return the weekly frequency parsed from each free-text description of operating days."""
    return night.running_day_texts(read_night_documents(spark, night_location))


def night_calendar_flags(spark: SparkSession, night_location: str) -> DataFrame:
    """Compare the calendar's weekday flags with the frequency parsed from free text."""
    return night.calendar_flags(read_night_documents(spark, night_location))


def sources_union_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union and clean GTFS, night-train and exported trips into ``trips_clean`` and return quality metrics per feed.

    Trips are deduplicated across feeds, keeping the record from the first feed in that order.
    """
    extractors = {
        **_build_extractors(spark, data_dir),
        "exports": lambda: read_exports(spark, data_dir),
    }
    flagged_trips = flag_rejected_rows(combined.concatenate(spark, extractors))
    valid_trips = flagged_trips.filter("reason is null").select(
        "feed", "row_id", *TRIP_COLUMNS
    )
    with Store(spark, output).commit() as commit:
        stored_tables = commit.replace_all(
            {
                "trips_clean": valid_trips,
                "quality": compute_quality_metrics(flagged_trips, ["feed"]),
            }
        )
    return stored_tables["quality"]


def extract_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count GTFS trips by train type and service type, and night trips by origin country."""
    columns = {"gtfs": ["train_type", "service_type"], "night": ["origin_country"]}
    extractors = _build_extractors(spark, data_dir)
    return combined.value_counts(
        dict(zip(extractors, run_concurrently(spark, extractors.values()))), columns
    )


def station_match_across_feeds(
    spark: SparkSession, data_dir: str, radius_m: int = 1000
) -> DataFrame:
    """Match each night-train station to the nearest GTFS stop within ``radius_m`` metres."""
    night_stops = night.stops(read_night_documents(spark, data_dir))
    return combined.match_stations(
        night_stops, read_gtfs(spark, data_dir).stops, radius_m
    )
