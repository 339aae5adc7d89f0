"""Test monitoring metrics against reference SQL on sample telemetry and edge-case time series."""

import math
import random
from collections import defaultdict

import pytest

from raillake.plans.monitoring import access_log, jobs
from raillake.sources.tables import read_table
from tests.support import (
    add_files,
    assert_matches_sql,
    seconds_after_noon,
    collect_dicts,
    make_request,
    make_scrape,
    run_statement,
    collect_sorted_tuples,
)

LATENCY_BUCKETS_METRIC = "http_request_duration_seconds_bucket"
JOBS_BY_STATEMENT = {
    "monitoring_board": jobs.monitoring_board,
    "counter_steps": jobs.counter_steps,
    "extrapolated_increase": jobs.counter_increase_extrapolated,
    "bucket_latency_p95": jobs.bucket_latency_p95,
    "target_availability": jobs.target_availability,
    "target_outages": jobs.target_outages,
    "error_incidents": jobs.error_incidents,
}


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    """Write samples on window boundaries, with long gaps, frequent resets, invalid values and colliding labels."""
    rng = random.Random(4)
    statuses = ("2xx", "5xx", "5", None)
    series = [
        {"status": status, "handler": handler}
        for status in statuses
        for handler in ("none", None)
    ]
    series += [
        {"metric": LATENCY_BUCKETS_METRIC, "le": le}
        for le in ("0.1", "1", "1.0", "+Inf", "soon", None)
    ]
    series += [
        {"metric": LATENCY_BUCKETS_METRIC, "le": "+Inf", "handler": "/only-unbounded"}
    ]
    series += [
        {"metric": "up"},
        {"metric": "up", "handler": "/other"},
        {"metric": "up", "instance": "second"},
    ]
    scrape_offsets = [*range(0, 700, 10), *range(3500, 3700, 20), 0.001, 59.999, 300.5]
    rows = [
        make_scrape(
            seconds,
            rng.choice([0, 0, 1, 1, 1, 2, 19, 20, 0.5, None, math.nan, math.inf]),
            **labels
        )
        for labels in series
        for seconds in rng.sample(scrape_offsets, 30)
    ]
    return add_files(
        tmp_path_factory.mktemp("awkward"), metric_samples=rows + rows[::7]
    )


@pytest.mark.parametrize("name", JOBS_BY_STATEMENT)
def test_job_matches_sql(spark, sample_dir, awkward_dir, name):
    for data_dir in (sample_dir, awkward_dir):
        assert_matches_sql(JOBS_BY_STATEMENT[name](spark, data_dir), name, data_dir)


def test_counters_are_rebuilt_from_access_log(spark, sample_dir):
    assert_matches_sql(
        jobs.request_counters_export(spark, sample_dir), "request_counters", sample_dir
    )


def test_window_metrics_support_batch_backfill(spark, sample_dir):
    requests_df = read_table(spark, sample_dir, "api_requests")
    assert_matches_sql(
        access_log.LATENCY_P95.over(requests_df), "latency_p95", sample_dir
    )


def test_metrics_match_hand_computed_values(spark, tmp_path):
    rows = [
        make_scrape(seconds, value)
        for seconds, value in [(0, 100), (5, 104), (905.5, 3)]
    ]
    states = {0: 0, 5: 1, 295: 0, 305: 0, 900: 1, 905: 0}
    rows += [make_scrape(seconds, state, "up") for seconds, state in states.items()]
    for le, count in {"0.5": 9, "1": 19, "+Inf": 20}.items():
        rows += [
            make_scrape(0, 0, LATENCY_BUCKETS_METRIC, le=le),
            make_scrape(5, count, LATENCY_BUCKETS_METRIC, le=le),
        ]
    data_dir = add_files(tmp_path, metric_samples=rows)

    steps_df = jobs.counter_steps(spark, data_dir).filter("le = 'none'")
    assert collect_sorted_tuples(steps_df, "gap_s", "step", "is_reset") == [
        (5, 4, False),
        (900.5, 3, True),
    ]
    latency_df = jobs.bucket_latency_p95(spark, data_dir)
    assert collect_sorted_tuples(latency_df) == [
        (seconds_after_noon(seconds), "none", 20, 1) for seconds in range(10, 310, 10)
    ]
    assert collect_sorted_tuples(jobs.target_outages(spark, data_dir)) == [
        ("api", seconds_after_noon(0), seconds_after_noon(5), 1, 5),
        ("api", seconds_after_noon(295), seconds_after_noon(900), 2, 605),
        ("api", seconds_after_noon(905), None, 1, None),
    ]


def test_latency_quantiles_are_within_rank_error_tolerance(spark, larger_sample_dir):
    durations = defaultdict(list)
    for row in run_statement("distinct_requests", larger_sample_dir):
        if row["duration_s"] is not None:
            durations[
                row["ts"].replace(minute=0, second=0, microsecond=0), row["handler"]
            ].append(row["duration_s"])
    estimates = collect_dicts(jobs.latency_quantiles_approx(spark, larger_sample_dir))
    assert len(estimates) == len(durations)
    for row in estimates:
        values = durations[row["hour_start"], row["handler"]]
        assert row["requests"] == len(values)
        for name, quantile in access_log.LATENCY_QUANTILES.items():
            assert (
                sum(value < row[name] for value in values)
                <= (quantile + 0.005) * len(values) + 1
            )
            assert (
                sum(value <= row[name] for value in values)
                >= (quantile - 0.005) * len(values) - 1
            )


def test_latency_quantiles_ignore_duplicates_and_invalid_durations(spark, tmp_path):
    durations = [0.0, 0.2, 9.0, -1.0, math.nan, math.inf, None]
    requests = [
        make_request(index, duration_s=duration)
        for index, duration in enumerate(durations)
    ]
    data_dir = add_files(
        tmp_path,
        api_requests=[
            *requests,
            *[requests[2]] * 5,
            make_request(9, ts=seconds_after_noon(-0.001), duration_s=1.0),
        ],
    )
    assert collect_sorted_tuples(jobs.latency_quantiles_approx(spark, data_dir)) == [
        (seconds_after_noon(-3600), "none", 1, 1, 1, 1),
        (seconds_after_noon(0), "none", 3, 0.2, 9, 9),
    ]
