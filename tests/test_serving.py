"""Test searches, rankings and indicators."""

import pytest
from raillake.plans.serving import jobs, search
from raillake.plans.serving.search import Search, get_search_page
from raillake.plans.warehouse.reading import open_warehouse
from raillake.sources.store import Store
from tests.support import (
    add_files,
    assert_matches_sql,
    make_export,
    collect_dicts,
    make_request,
    run_statement,
    stop,
    collect_sorted_tuples,
)

REPLAY_JOBS = {
    "search_totals": jobs.search_totals_batch,
    "search_pages": jobs.search_pages_batch,
    "unanswered_searches": jobs.unanswered_searches,
    "service_lookups": jobs.service_lookup_batch,
}
EXPORTS = [
    make_export(
        1,
        origin_stop_name="Écluse Nord",
        route_name="1",
        train_type="Intervilles",
        departure_time="09:00",
    ),
    make_export(
        2,
        origin_stop_name="Ecluse",
        route_name="2",
        train_type="Intervilles de nuit",
        service_type="Nuit",
    ),
    make_export(3, origin_stop_name="St. Jean \\ 50%", destination_country="CH"),
    make_export(4, origin_stop_name="Sta Jeanne", departure_time="24:10"),
]
SEARCH_CASES = {
    Search(): ["T4", "T2", "T3", "T1"],
    Search(ville_depart="", pays_origine=""): ["T4", "T2", "T3", "T1"],
    Search(ville_depart="ÉCLUSE"): ["T1"],
    Search(ville_depart="_cluse"): ["T2", "T1"],
    Search(ville_depart="_cluse", service_type="Nuit"): ["T2"],
    Search(ville_depart="st."): ["T3"],
    Search(ville_depart="jean%\\"): ["T3"],
    Search(ville_depart="' or 1=1 --"): [],
    Search(ville_arrivee="our", pays_destination="ch"): ["T3"],
    Search(type_train="intervilles"): ["T1"],
    Search(type_train="intervilles%"): ["T2", "T1"],
    Search(service_type="nuit"): [],
}


@pytest.fixture(scope="module")
def small_dir(spark, tmp_path_factory):
    pages = [{}, {"page_limit": 2, "page_offset": 1}, {"page_offset": 2**31 - 1}]
    pages += [{"page_limit": 0}, {"page_offset": -1}]
    request_params = [None] + [
        {**{name: getattr(query, name) for name in search.FILTERS}, **page}
        for query in SEARCH_CASES
        for page in pages
    ]
    requests = [
        make_request(index, handler="/dessertes", params=params)
        for index, params in enumerate(request_params)
    ]
    return add_files(
        tmp_path_factory.mktemp("search"),
        trip_exports=EXPORTS,
        code_lists=[],
        api_requests=requests * 2,
    )


@pytest.fixture(scope="module")
def warehouse(spark, small_dir):
    return open_warehouse(spark, small_dir, many_reads=True)


@pytest.mark.parametrize("name", ["search_totals", "search_pages"])
def test_replay_of_edge_case_searches_matches_sql(spark, small_dir, name):
    assert_matches_sql(REPLAY_JOBS[name](spark, small_dir), name, small_dir)


@pytest.mark.parametrize("asked", SEARCH_CASES)
def test_search_filters_return_matching_trips(warehouse, asked):
    expected = [
        (position, len(SEARCH_CASES[asked]), trip_id)
        for position, trip_id in enumerate(SEARCH_CASES[asked], 1)
    ]
    assert (
        collect_sorted_tuples(
            get_search_page(warehouse, asked), "position", "total", "trip_id"
        )
        == expected
    )


@pytest.mark.parametrize("deep_position", [0, 100])
def test_pagination_preserves_positions_and_total(
    warehouse, monkeypatch, deep_position
):
    monkeypatch.setattr(search, "DEEP_POSITION", deep_position)
    page_df = get_search_page(warehouse, Search(limit=2, offset=1))
    assert collect_sorted_tuples(page_df, "position", "total", "trip_id") == [
        (2, 4, "T2"),
        (3, 4, "T3"),
    ]


@pytest.mark.parametrize("page", [{"limit": 0}, {"limit": 501}, {"offset": -1}])
def test_invalid_page_bounds_are_rejected(page):
    with pytest.raises(ValueError):
        Search(**page)


def test_lookup_by_id_is_exact(spark, small_dir):
    assert collect_sorted_tuples(
        jobs.service_detail(spark, small_dir, "T2"), "gare_origine"
    ) == [("Ecluse",)]
    assert jobs.service_detail(spark, small_dir, "t2").isEmpty()


def test_dashboard_stores_panels(spark, sample_dir, tmp_path):
    summary_df = jobs.control_dashboard(spark, sample_dir, str(tmp_path))
    assert_matches_sql(summary_df, "dashboard_summary", sample_dir)
    store = Store(spark, tmp_path)
    assert_matches_sql(store.read("run_history"), "latest_quality_runs", sample_dir)
    assert_matches_sql(store.read("operators"), "services_by_operator", sample_dir)
    assert_matches_sql(store.read("countries"), "services_by_country", sample_dir)
    assert collect_sorted_tuples(store.read("top_operators"), "position") == list(
        zip(range(1, 16))
    )


def test_indicators_handle_empty_warehouse(spark, tmp_path):
    empty_dir = add_files(tmp_path, trip_exports=[], code_lists=[], quality_log=[])
    assert_matches_sql(
        jobs.control_dashboard(spark, empty_dir), "dashboard_summary", empty_dir
    )
    assert_matches_sql(
        jobs.portal_indicators(spark, empty_dir), "portal_indicators", empty_dir
    )
    assert jobs.emission_summary(spark, empty_dir).isEmpty()


def test_coverage_estimates_are_within_five_percent(spark, larger_sample_dir):
    exact_counts = {
        (row["scope"], row["label"]): row
        for row in run_statement("exact_coverage", larger_sample_dir)
    }
    estimates = collect_dicts(jobs.coverage_counts_approx(spark, larger_sample_dir))
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        expected = exact_counts[row["scope"], row["label"]]
        assert row["nb_dessertes"] == expected["nb_dessertes"]
        for name in ("stations", "links"):
            assert row[name] == pytest.approx(expected[name], rel=0.05, abs=2)


def test_coverage_distinguishes_same_station_name_across_countries(spark, small_dir):
    assert_matches_sql(
        jobs.coverage_counts_approx(spark, small_dir), "exact_coverage", small_dir
    )
