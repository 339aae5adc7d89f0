"""Schemas and readers for the raw input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raillake.sources.files import Files

# Columns of the flat trip schema shared by all sources.
TRIP_COLUMNS = (
    "trip_id",
    "agency_name",
    "route_name",
    "train_type",
    "service_type",
    "origin_stop_name",
    "origin_country",
    "destination_stop_name",
    "destination_country",
    "departure_time",
    "arrival_time",
    "distance_km",
    "duration_h",
    "emission_gco2e_pkm",
    "total_emission_gco2e",
    "frequency_per_week",
    "source_dataset",
    "traction",
)

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

SCHEMAS = {
    "gtfs_agency": "agency_id string, agency_name string, agency_url string, agency_timezone string",
    "gtfs_routes": """route_id string, agency_id string, route_short_name string,
        route_long_name string, route_type int""",
    "gtfs_stops": "stop_id string, stop_name string, stop_lat double, stop_lon double",
    "gtfs_trips": """line_no bigint, trip_id string, route_id string, service_id string,
        trip_headsign string, direction_id int""",
    "gtfs_stop_times": """trip_id string, stop_sequence int, stop_id string, arrival_time string,
        departure_time string""",
    "gtfs_calendar_dates": "service_id string, service_date string, exception_type int",
    "gtfs_calendar": f"service_id string, {' int, '.join(WEEKDAYS)} int, start_date string, end_date string",
    "night_files": "doc_id bigint, file_name string, body string",
    "trip_exports": "row_id bigint, file_name string, exported_at timestamp, "
    + ", ".join(f"{name} string" for name in TRIP_COLUMNS),
    "code_lists": "list_name string, code string, mapped string",
    "quality_log": """id_log bigint, date_execution timestamp, nb_lignes_lues bigint,
        nb_lignes_chargees bigint, nb_doublons_supprimes bigint, nb_valeurs_manquantes bigint,
        taux_completude_pct decimal(5,2)""",
    "api_requests": """request_id bigint, ts timestamp, logged_at timestamp, instance string,
        http_method string, handler string, url_path string, status int, duration_s double,
        params struct<ville_depart: string, ville_arrivee: string, type_train: string,
            service_type: string, pays_origine: string, pays_destination: string,
            page_limit: int, page_offset: int>,
        body string""",
    "metric_samples": """scraped_at timestamp, instance string, metric string, handler string,
        status string, le string, sample_value double""",
}
# A new version of the GTFS feed fully replaces these tables.
REISSUED_GTFS_TABLES = ("trips", "stop_times", "calendar_dates")
SCHEMAS |= {
    f"gtfs_next_{table}": SCHEMAS[f"gtfs_{table}"] for table in REISSUED_GTFS_TABLES
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether a raw table exists."""
    return Files(spark, data_dir).exists(table_path(data_dir, table))
