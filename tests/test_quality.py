"""Test cleaning, warehouse validation rules, run history and corrections."""

import pytest
from raillake.plans.quality import cleaning, corrections, jobs, rules
from raillake.sources.store import Store
from raillake.sources.tables import SCHEMAS
from tests.support import (
    add_files,
    assert_matches_sql,
    seconds_after_noon,
    make_export,
    stop,
    collect_sorted_tuples,
)


def make_exports_df(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMAS["trip_exports"])


def test_cleaning_stores_trips_and_quality_metrics_from_same_run(
    spark, sample_dir, tmp_path
):
    assert_matches_sql(
        jobs.trips_clean(spark, sample_dir, str(tmp_path)), "trips_clean", sample_dir
    )
    assert_matches_sql(
        Store(spark, tmp_path).read("quality"), "quality_report", sample_dir
    )


def test_duplicates_are_rejected_even_if_first_row_is_incomplete(spark):
    raw_df = make_exports_df(
        spark,
        make_export(2, trip_id="a"),
        make_export(1, trip_id=" a", arrival_time="noon", service_type="soir"),
        make_export(
            3,
            trip_id="A",
            service_type=" NUIT",
            origin_country="fr",
            traction="Diesel",
            origin_stop_name=" ",
        ),
        make_export(4, trip_id=None, distance_km="12d"),
        make_export(5, trip_id=None, distance_km=None),
    )
    cleaned_rows = collect_sorted_tuples(
        cleaning.clean_trips(raw_df),
        "row_id",
        "service_type",
        "origin_country",
        "traction",
        "origin_stop_name",
    )
    assert cleaned_rows == [(3, "Nuit", "FR", "diesel", "")]
    assert collect_sorted_tuples(
        cleaning.rejected_rows(raw_df),
        "row_id",
        "first_row_id",
        "missing_columns",
        "raw.trip_id",
    ) == [
        (1, None, "arrival_time,service_type", " a"),
        (2, 1, None, "a"),
        (4, None, "trip_id", None),
        (5, 4, None, None),
    ]
    assert collect_sorted_tuples(
        cleaning.compute_quality_metrics(
            cleaning.flag_rejected_rows(cleaning.standardise(raw_df))
        )
    ) == [(5, 1, 2, 2, 20.0)]


def test_empty_input_returns_zero_counts_and_null_rate(spark, tmp_path):
    assert collect_sorted_tuples(
        jobs.quality_report(spark, add_files(tmp_path, trip_exports=[]))
    ) == [(0, 0, 0, 0, None)]


def test_rules_check_values_as_they_would_be_stored(spark):
    boundary_cases = [
        ("range", "distance_km", "-0.0049", "-0.005"),
        ("range", "distance_km", "999999.9949", "999999.995"),
        ("range", "duration_h", "999.994", "1e300"),
        ("range", "emission_gco2e_pkm", "-9999.994", "-9999.995"),
        ("range", "frequency_per_week", "7.49", "7.5"),
        ("range", "frequency_per_week", "-0.5", "-0.51"),
        ("length", "train_type", "😀" * 60, "x" * 61),
        ("length", "origin_country", "éé", ""),
        ("not_null", "agency_name", "", None),
        ("same_station", "destination_stop_name", "aval", "Aval "),
    ]
    rows, expected = [], []
    for rule, column, valid_value, invalid_value in boundary_cases:
        rows += [
            make_export(len(rows), **{column: valid_value}),
            make_export(len(rows) + 1, **{column: invalid_value}),
        ]
        expected.append((len(rows) - 1, rule, column))
    assert (
        collect_sorted_tuples(
            rules.find_violations(make_exports_df(spark, *rows)),
            "row_id",
            "rule",
            "column_name",
        )
        == expected
    )
    assert collect_sorted_tuples(
        rules.get_valid_trips(make_exports_df(spark, *rows)), "row_id"
    ) == list(zip(range(0, len(rows), 2)))


def test_strict_mode_writes_report_before_raising(spark, tmp_path):
    data_dir = add_files(tmp_path, trip_exports=[make_export(1, route_name=None)])
    with pytest.raises(rules.RuleViolationError):
        jobs.constraint_violations(spark, data_dir, f"{data_dir}/report", strict=True)
    assert collect_sorted_tuples(
        Store(spark, f"{data_dir}/report").read("violations_per_rule")
    ) == [("not_null", "route_name", 1)]


@pytest.mark.parametrize("runs", [0, 101])
def test_out_of_range_run_limit_is_rejected(spark, sample_dir, runs):
    with pytest.raises(ValueError, match="1 to 100"):
        jobs.latest_quality_runs(spark, sample_dir, runs)


def test_corrections_resume_after_interruption_and_are_not_reverted_by_late_files(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, tmp_path)
    original_apply = corrections.apply_delivery
    raw_df = make_exports_df(
        spark,
        make_export(
            1,
            trip_id="a",
            file_name="correction",
            exported_at=seconds_after_noon(60),
            distance_km=None,
        ),
        make_export(
            2, trip_id="b", file_name="correction", exported_at=seconds_after_noon(60)
        ),
        make_export(
            3, trip_id="a", file_name="late", exported_at=seconds_after_noon(0)
        ),
        make_export(
            4,
            trip_id="b",
            file_name="late",
            exported_at=seconds_after_noon(60),
            distance_km="7",
        ),
        make_export(
            5,
            trip_id="b",
            file_name="late",
            exported_at=seconds_after_noon(90),
            arrival_time=None,
        ),
    )

    def apply_once(*args):
        monkeypatch.setattr(corrections, "apply_delivery", stop)
        original_apply(*args)

    monkeypatch.setattr(corrections, "apply_delivery", apply_once)
    with pytest.raises(InterruptedError):
        corrections.apply_pending_exports(store, raw_df)
    assert collect_sorted_tuples(
        store.read(corrections.APPLIED_FILES), "file_name"
    ) == [("correction",)]

    monkeypatch.setattr(corrections, "apply_delivery", apply_once)
    corrections.apply_pending_exports(store, raw_df)
    original_apply(store, cleaning.standardise(raw_df))
    assert collect_sorted_tuples(
        store.read(corrections.TRIPS), "trip_id", "row_id", "distance_km"
    ) == [("a", 1, None), ("b", 4, 7)]
