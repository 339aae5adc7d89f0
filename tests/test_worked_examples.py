"""Job tests on small synthetic datasets with hand-calculated expected results."""

import json
from datetime import date

import pytest

from raillake.plans.feeds import jobs as feeds
from raillake.plans.learning import jobs as learning
from raillake.plans.monitoring import jobs as monitoring
from raillake.plans.network import jobs as network
from raillake.plans.quality import jobs as quality
from raillake.plans.serving import jobs as serving
from tests.small_feeds import FEEDS, table
from tests.support import (
    add_files,
    seconds_after_noon,
    make_export,
    make_request,
    make_scrape,
    collect_sorted_tuples,
)

CROSS_BORDER_OVERRIDES = {
    "destination_stop_name": "Zell",
    "destination_country": "CH",
    "route_name": "Alpine",
}
RETURN_TRIP_OVERRIDES = {"origin_stop_name": "Bourg", "destination_stop_name": "Aval"}
EXPORTS = [
    make_export(1),
    make_export(
        2,
        train_type="Express",
        service_type="Nuit",
        duration_h="3",
        distance_km="200",
        **RETURN_TRIP_OVERRIDES
    ),
    make_export(
        3,
        train_type="Express",
        duration_h="0.5",
        distance_km=None,
        frequency_per_week=None,
    ),
    make_export(
        4,
        service_type="Nuit",
        duration_h="8",
        frequency_per_week="2",
        **CROSS_BORDER_OVERRIDES
    ),
    make_export(5, file_name="b.csv", departure_time="noon", distance_km=""),
    make_export(6, file_name="b.csv", origin_stop_name=None, distance_km=None),
    make_export(7, file_name="c.csv", trip_id="T1", distance_km=None),
]
PREDICTION_FEATURES = {
    "distance_km": 1,
    "duree_h": 1,
    "type_train": "Express",
    "service_type": "Jour",
    "nom_operateur": "Rail",
}
SEARCHES = [
    {"ville_depart": "Nowhere"},
    {"ville_depart": "NOWHERE%"},
    {"pays_origine": "ch"},
    {"ville_depart": "aval"},
]
REQUESTS = [
    *(
        make_request(number, handler="/dessertes", params=params)
        for number, params in enumerate(SEARCHES)
    ),
    make_request(
        10,
        handler="/predict",
        body=json.dumps(
            {**PREDICTION_FEATURES, "pays_origine": "FR", "pays_destination": "CH"}
        ),
    ),
    make_request(
        11,
        handler="/predict",
        body=json.dumps(
            {**PREDICTION_FEATURES, "pays_origine": "CH", "pays_destination": "FR"}
        ),
    ),
    make_request(12, handler="/predict", body=json.dumps(PREDICTION_FEATURES)),
]


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    return add_files(tmp_path_factory.mktemp("feeds"), **FEEDS)


@pytest.fixture(scope="module")
def export_dir(spark, tmp_path_factory):
    return add_files(
        tmp_path_factory.mktemp("exports"),
        trip_exports=EXPORTS,
        code_lists=[],
        api_requests=REQUESTS,
    )


def test_trip_endpoints_skip_unknown_stops_and_null_values(spark, feed_dir):
    assert collect_sorted_tuples(feeds.gtfs_trip_endpoints(spark, feed_dir)) == [
        ("1:OM", "Aval", 0, 0, "8:05:30", "Bourg", 1, 0, "09:35:00"),
        ("2:NT", "Aval", 0, 0, "22:00:00", "Zell", 1, 0, "30:20:00"),
        ("3:XY", "Bourg", 1, 0, "soon", "Aval", 0, 0, "11:00:00"),
    ]


def test_gtfs_extract_computes_distance_duration_emissions_and_frequency(
    spark, feed_dir
):
    day_trip = (
        "Omnibus",
        "Jour",
        "Aval",
        "FR",
        "Bourg",
        "FR",
        "08:05",
        "09:35",
        111.2,
        1.5,
        2.5,
        278,
    )
    night_trip = (
        "Noctilien",
        "Nuit",
        "Aval",
        "FR",
        "Zell",
        "CH",
        "22:00",
        "30:20",
        111.2,
        8.33,
        None,
        None,
    )
    unbranded_trip = (
        None,
        "Jour",
        "Bourg",
        "FR",
        "Aval",
        "FR",
        None,
        "11:00",
        111.2,
        None,
        None,
        None,
    )
    assert collect_sorted_tuples(feeds.gtfs_extract(spark, feed_dir)) == [
        (1, "1:OM", "National", "Main line", *day_trip, 2, "gtfs", None),
        (2, "2:NT", "National", "Main line", *night_trip, 1, "gtfs", None),
        (3, "2:NT", "National", "Main line", *night_trip, 2, "gtfs", None),
        (4, "3:XY", "National", "Main line", *unbranded_trip, 1, "gtfs", None),
    ]


def test_dropped_trips_report_first_matching_reason(spark, feed_dir):
    assert collect_sorted_tuples(feeds.gtfs_dropped_trips(spark, feed_dir)) == [
        (5, "loop", "same_endpoints"),
        (6, "idle", "no_calls"),
        (7, "1:OM", "not_rail"),
        (8, "foreign", "unknown_agency"),
        (9, "lost", "unknown_route"),
    ]


def test_feed_violations_are_counted(spark, feed_dir):
    assert dict(collect_sorted_tuples(feeds.gtfs_feed_validation(spark, feed_dir))) == {
        "route_unknown_agency": 1,
        "trip_unknown_route": 1,
        "trip_unknown_service": 2,
        "trip_without_calls": 3,
        "trip_repeated": 2,
        "call_unknown_trip": 1,
        "call_unknown_stop": 1,
        "call_repeated": 1,
        "call_bad_time": 1,
        "date_invalid": 1,
        "stop_bad_position": 1,
    }


def test_reports_on_extracted_trips(spark, feed_dir):
    assert collect_sorted_tuples(feeds.gtfs_cross_border_routes(spark, feed_dir)) == [
        ("Main line", "Zell", "CH", 1)
    ]
    assert collect_sorted_tuples(feeds.gtfs_code_list_gaps(spark, feed_dir)) == [
        ("brand", "TRN", 2, "loop"),
        ("brand", "XY", 1, "3:XY"),
        ("emission", "Noctilien", 2, "2:NT"),
    ]
    assert collect_sorted_tuples(feeds.extract_value_counts(spark, feed_dir)) == [
        ("gtfs", "service_type", "Jour", 2, 1),
        ("gtfs", "service_type", "Nuit", 2, 2),
        ("gtfs", "train_type", "Noctilien", 2, 1),
        ("gtfs", "train_type", "Omnibus", 1, 2),
        ("night", "origin_country", "AT", 1, 1),
    ]


def test_calendar_frequency_unions_periods_and_prioritizes_removals(spark, tmp_path):
    # The first of June 2026 is a Monday.
    mondays = (1, 0, 2, None, 0, 0, -1)
    daily = (1,) * 7
    calendar = [
        ("a", *mondays, "20260601", "20260615"),
        ("a", *mondays, "20260602", "20260628"),
        ("ever", *daily, "20260101", "99991231"),
        ("gone", *daily, "20260601", "20260601"),
        ("reversed", *daily, "20260602", "20260601"),
    ]
    exceptions = {
        "20260601": 2,
        "20260608": 1,
        "20260603": 1,
        "20260622": 2,
        "20260630": 2,
        "20260631": 1,
        "20260604": 3,
    }
    dates = [
        *(("a", *exception) for exception in exceptions.items()),
        ("a", "20260630", 1),
        ("gone", "20260601", 2),
    ]
    tables = table("gtfs_calendar", calendar) | table(
        "gtfs_calendar_dates", [*dates, *dates, ("once", "19691231", 1)]
    )
    span_days = (date.max - date(2026, 1, 1)).days
    assert collect_sorted_tuples(
        feeds.gtfs_calendar_frequency(spark, add_files(tmp_path, **tables))
    ) == [
        ("a", 4, 1, 2, 3, date(2026, 6, 3), date(2026, 6, 15), 12 / 7, 2),
        (
            "ever",
            span_days + 1,
            0,
            0,
            span_days + 1,
            date(2026, 1, 1),
            date.max,
            span_days / 7,
            7,
        ),
        ("gone", 1, 0, 1, 0, None, None, None, 0),
        ("once", 0, 1, 0, 1, date(1969, 12, 31), date(1969, 12, 31), 1, 1),
        ("reversed", 0, 0, 0, 0, None, None, None, 0),
    ]


def test_missing_values_include_null_and_unparseable_values(spark, export_dir):
    rows = collect_sorted_tuples(quality.missing_values_by_file(spark, export_dir))
    assert len(rows) == 12
    assert [row for row in rows if row[-1] < 100] == [
        ("a.csv", "distance_km", 4, 1, 0, 75),
        ("b.csv", "departure_time", 2, 0, 1, 50),
        ("b.csv", "distance_km", 2, 1, 1, 0),
        ("b.csv", "origin_stop_name", 2, 1, 0, 50),
    ]


def test_reports_on_corridors_and_stations(spark, export_dir):
    assert collect_sorted_tuples(network.day_night_corridors(spark, export_dir)) == [
        ("Aval", "FR", "Bourg", "FR", 1, 2, 3, 0.5, False),
        ("Aval", "FR", "Zell", "CH", 1, 0, 8, None, True),
    ]
    assert collect_sorted_tuples(network.station_service_levels(spark, export_dir)) == [
        ("Aval", "FR", 3, 1, 1, 2, 7, False),
        ("Bourg", "FR", 1, 2, 1, 1, 5, True),
        ("Zell", "CH", 0, 1, 0, 0, 0, True),
    ]


def test_reports_on_zero_result_searches_and_unseen_categories(spark, export_dir):
    zero_result_df = serving.unanswered_searches(spark, export_dir)
    assert collect_sorted_tuples(
        zero_result_df, "position", "ville_depart", "pays_origine", "nb_requests"
    ) == [
        (1, "%nowhere%", "", 2),
        (2, "%", "CH", 1),
    ]
    # Services inherit the train type of their route's first trip (Omnibus), so Express is not in the training data.
    assert collect_sorted_tuples(
        learning.unseen_request_categories(spark, export_dir)
    ) == [
        ("pays_origine", "CH", 1),
        ("type_train", "Express", 2),
    ]


def test_dashboard_panels_and_error_incidents(spark, tmp_path):
    counters = [({"status": "2xx"}, 3), ({"status": "5xx"}, 9)]
    counters += [
        ({"metric": "http_request_duration_seconds_bucket", "le": le}, 20)
        for le in ("2", "+Inf")
    ]
    rows = [
        make_scrape(5 * step, step * increase, handler="/x", **labels)
        for labels, increase in counters
        for step in (0, 1)
    ]
    data_dir = add_files(
        tmp_path,
        metric_samples=[*rows, make_scrape(5, 1, "up"), make_scrape(155, 0, "up")],
    )
    series = [
        ("error_ratio", 10, 300, "all", 0.75),
        ("latency_p95", 10, 300, "/x", 1.9),
        ("request_rate", 10, 60, "/x", 0.2),
        ("status_increase", 10, 300, "2xx", 3),
        ("status_increase", 10, 300, "5xx", 9),
        ("up", 10, 150, "api", 1),
        ("up", 160, 450, "api", 0),
    ]
    expected = [
        (panel, seconds_after_noon(tick), *fields)
        for panel, start, end, *fields in series
        for tick in range(start, end + 1, 10)
    ]
    assert collect_sorted_tuples(
        monitoring.monitoring_board(spark, data_dir)
    ) == sorted(expected)
    assert collect_sorted_tuples(monitoring.error_incidents(spark, data_dir)) == [
        (seconds_after_noon(10), seconds_after_noon(300), 30, 0.75, 0.5)
    ]


def test_counter_increase_extrapolates_to_nearby_window_boundaries_but_not_below_zero(
    spark, tmp_path
):
    data_dir = add_files(
        tmp_path, metric_samples=[make_scrape(30, 2), make_scrape(50, 12)]
    )
    # The counter increases by 10 in 20 seconds. Each evaluation extrapolates 4 seconds
    # backward (capped where the counter would reach zero) and 10 seconds forward.
    expected = [
        (seconds_after_noon(tick), "none", 17, 1) for tick in range(60, 301, 60)
    ]
    assert (
        collect_sorted_tuples(monitoring.counter_increase_extrapolated(spark, data_dir))
        == expected
    )


def test_availability_has_a_slot_for_every_missed_scrape(spark, tmp_path):
    rows = [
        make_scrape(seconds, value, "up")
        for seconds, value in [(1, 0), (4.9, 1), (10, None), (15, 2)]
    ]
    assert collect_sorted_tuples(
        monitoring.target_availability(spark, add_files(tmp_path, metric_samples=rows))
    ) == [
        ("api", seconds_after_noon(0), True, 1),
        ("api", seconds_after_noon(5), False, 0),
        ("api", seconds_after_noon(10), True, 0),
        ("api", seconds_after_noon(15), True, 0),
    ]


def test_request_counters_accumulate_per_series(spark, tmp_path):
    log_entries = [(1, 0.5, 200), (2, 5, 204), (2, 5, 204), (3, 61, 200), (4, 0, 999)]
    rows = [
        make_request(number, ts=seconds_after_noon(seconds), status=status)
        for number, seconds, status in log_entries
    ]
    assert collect_sorted_tuples(
        monitoring.request_counters_export(
            spark, add_files(tmp_path, api_requests=rows)
        )
    ) == [
        ("api", "none", "2xx", seconds_after_noon(5), 2, 2),
        ("api", "none", "2xx", seconds_after_noon(65), 1, 3),
        ("api", "none", "none", seconds_after_noon(0), 1, 1),
    ]
