"""Test extraction from the GTFS and night train feeds."""

import json
from datetime import date

import pytest

from raillake.plans.feeds import jobs
from raillake.sources.store import Store
from raillake.sources.tables import SCHEMAS, TRIP_COLUMNS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    run_statement,
)

JOBS_BY_STATEMENT = {
    "gtfs_feed_violations": jobs.gtfs_feed_validation,
    "gtfs_rail_trips": jobs.gtfs_rail_trips,
    "gtfs_code_list_gaps": jobs.gtfs_code_list_gaps,
    "gtfs_trip_endpoints": jobs.gtfs_trip_endpoints,
    "gtfs_service_frequency": jobs.gtfs_service_frequency,
    "gtfs_calendar_frequency": jobs.gtfs_calendar_frequency,
    "gtfs_dropped_trips": jobs.gtfs_dropped_trips,
    "gtfs_cross_border_routes": jobs.gtfs_cross_border_routes,
    "night_flat_trips": jobs.night_extract,
    "night_trip_screening": jobs.night_trip_screening,
    "night_frequency_text": jobs.night_frequency_text,
    "night_calendar_flags": jobs.night_calendar_flags,
    "extract_value_counts": jobs.extract_value_counts,
    "nearest_gtfs_stops": jobs.station_match_across_feeds,
}


def make_documents(spark, *files):
    rows = [
        (doc_id, file_name, body) for doc_id, (file_name, body) in enumerate(files, 1)
    ]
    return spark.createDataFrame(rows, SCHEMAS["night_files"])


@pytest.mark.parametrize("name", JOBS_BY_STATEMENT)
def test_job_matches_sql(spark, sample_dir, name):
    assert_matches_sql(JOBS_BY_STATEMENT[name](spark, sample_dir), name, sample_dir)


def test_gtfs_trips_are_extracted_and_exported(spark, sample_dir, tmp_path):
    trips_df = jobs.gtfs_extract(spark, sample_dir, output=str(tmp_path))
    assert_matches_sql(trips_df, "gtfs_flat_trips", sample_dir)
    assert_same_rows(
        Store(spark, tmp_path).read("gtfs_trips_csv"),
        trips_df.select(*TRIP_COLUMNS).toArrow(),
    )


def test_feed_quality_report_matches_sql_and_clean_row_count(
    spark, sample_dir, tmp_path
):
    report_df = jobs.sources_union_quality(spark, sample_dir, str(tmp_path))
    assert_matches_sql(
        report_df, "quality_by_feed", sample_dir, raw_rows="all_source_rows"
    )
    assert Store(spark, tmp_path).read("trips_clean").count() == sum(
        row.nb_lignes_chargees for row in report_df.collect()
    )


def test_current_records_match_sql_as_json_values(spark, larger_sample_dir, tmp_path):
    def index_by_key(rows):
        return {
            (row["file_name"], row["record_key"]): {
                **row,
                "record_json": json.loads(row["record_json"]),
            }
            for row in rows
        }

    records_df = jobs.night_records(spark, larger_sample_dir, str(tmp_path))
    assert index_by_key(collect_dicts(records_df)) == index_by_key(
        run_statement("night_records", larger_sample_dir)
    )
    assert "unreadable_documents" in Store(spark, tmp_path).snapshot()
