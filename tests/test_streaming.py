"""Test that streaming results match batch results despite out-of-order data, duplicates and restarts."""

import random
import time

import pytest
from pyspark.errors import StreamingQueryException

from raillake.operators.dedup import deduplicate_within_batches
from raillake.plans.quality import cleaning
from raillake.runtime import settings, run_concurrently
from raillake.sources.files import Files
from raillake.sources.store import Store
from raillake.streaming import jobs, runner, warehouse
from tests.support import (
    add_files,
    assert_matches_sql,
    make_export,
    capture_plans,
    read_raw_rows,
    make_request,
    make_scrape,
    stop,
    collect_sorted_tuples,
)

STREAM_JOBS = {
    "request_rate": (jobs.request_rate_stream, "api_requests"),
    "error_ratio": (jobs.error_ratio_stream, "api_requests"),
    "latency_p95": (jobs.latency_p95_stream, "api_requests"),
    "status_volume": (jobs.status_volume_stream, "api_requests"),
    "target_status": (jobs.target_status_stream, "metric_samples"),
    "counter_totals": (jobs.counter_totals_stream, "metric_samples"),
}


def make_overlapping_batches(sample_dir, table):
    rows = read_raw_rows(sample_dir, table)
    random.Random(5).shuffle(rows)
    return rows[: len(rows) * 2 // 3], rows[len(rows) // 2 :]


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_matches_sql(spark, sample_dir, tmp_path, name):
    job, table = STREAM_JOBS[name]
    for rows in make_overlapping_batches(sample_dir, table):
        input_dir = add_files(tmp_path, **{table: rows})
    assert_matches_sql(
        job(spark, input_dir, f"{input_dir}/out", files_per_batch=1), name, sample_dir
    )
    assert Store(spark, f"{input_dir}/out").snapshot().number == 2


def test_hot_key_is_partially_deduplicated_before_shuffle(spark):
    df = spark.range(0, 60_000, numPartitions=3).selectExpr(
        "id", "if(id % 3 = 0, -1, nullif(id, 1)) as key"
    )
    deduplicated_df = deduplicate_within_batches(df, "key")
    assert collect_sorted_tuples(deduplicated_df.filter("key = -1"), "id") == [
        (0,),
        (10_002,),
        (20_001,),
        (30_000,),
        (40_002,),
        (50_001,),
    ]
    assert deduplicated_df.filter("not key <=> -1").count() == 40_000


def test_single_file_table_can_be_streamed(spark, sample_dir):
    assert_matches_sql(
        jobs.target_status_stream(spark, sample_dir), "target_status", sample_dir
    )


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "api_requests.parquet").mkdir()
    assert jobs.request_rate_stream(spark, str(tmp_path)).isEmpty()


def test_running_stream_ingests_new_files_until_stopped(spark, sample_dir, tmp_path):
    input_dir = add_files(tmp_path, api_requests=[])
    store = Store(spark, tmp_path / "out")

    def write_batches_then_stop():
        deadline = time.monotonic() + 300
        for expected_version, rows in enumerate(
            [*make_overlapping_batches(sample_dir, "api_requests"), None], 1
        ):
            while (
                store.snapshot().number < expected_version
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)
            if rows:
                add_files(tmp_path, api_requests=rows)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()

    result_df, _ = run_concurrently(
        spark,
        [
            lambda: jobs.status_volume_stream(
                spark, input_dir, store.location, "1 second"
            ),
            write_batches_then_stop,
        ],
    )
    assert_matches_sql(result_df, "status_volume", sample_dir)


@pytest.mark.parametrize("after_publishing", [False, True])
def test_interrupted_batch_is_applied_exactly_once(
    spark, sample_dir, tmp_path, monkeypatch, after_publishing
):
    first_batch, second_batch = make_overlapping_batches(sample_dir, "api_requests")
    input_dir = add_files(tmp_path, api_requests=first_batch)
    original_create_text = Files.create_text

    def fail_on_manifest_write(*args):
        if after_publishing:
            original_create_text(*args)
        stop()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Files, "create_text", fail_on_manifest_write)
        jobs.error_ratio_stream(spark, input_dir, f"{input_dir}/out")
    add_files(tmp_path, api_requests=second_batch)
    assert_matches_sql(
        jobs.error_ratio_stream(spark, input_dir, f"{input_dir}/out"),
        "error_ratio",
        sample_dir,
    )


def test_late_sample_is_merged_in_event_time_order(spark, tmp_path):
    batches_and_totals = [
        ([make_scrape(0, 10), make_scrape(900, 15)], (2, 5, 0)),
        ([make_scrape(0, 1, "up")], (2, 5, 0)),
        ([make_scrape(400, 2), make_scrape(0, 10)], (3, 15, 1)),
    ]
    for rows, expected in batches_and_totals:
        totals_df = jobs.counter_totals_stream(
            spark, add_files(tmp_path, metric_samples=rows), f"{tmp_path}/out"
        )
        assert collect_sorted_tuples(
            totals_df, "samples", "total_increase", "resets"
        ) == [expected]


def simulate_checkpoint_loss(monkeypatch):
    for module in (runner, warehouse):
        monkeypatch.setattr(
            module,
            "checkpoint_folder",
            lambda store, name: f"{store.location}/_elsewhere/{name}",
        )


def test_out_of_order_files_are_sorted_within_batch_and_rejected_across_batches(
    spark, tmp_path
):
    add_files(
        tmp_path,
        trip_exports=[make_export(3, trip_id="T", distance_km="3")],
        code_lists=[],
    )
    input_dir = add_files(
        tmp_path, trip_exports=[make_export(2, trip_id="T", distance_km="2")]
    )
    assert collect_sorted_tuples(
        jobs.warehouse_stream_load(spark, input_dir, f"{input_dir}/out"), "distance_km"
    ) == [(2,)]

    add_files(
        tmp_path,
        trip_exports=[make_export(0), make_export(1, trip_id="T", distance_km="1")],
    )
    with pytest.raises(StreamingQueryException, match="Row 0 arrived after row 3"):
        jobs.warehouse_stream_load(spark, input_dir, f"{input_dir}/out")
    services_df = jobs.warehouse_stream_load(
        spark, input_dir, f"{input_dir}/out", accept_late_rows=True
    )
    assert collect_sorted_tuples(services_df, "trip_id", "distance_km") == [
        ("T", 2),
        ("T0", 100),
    ]


def test_metric_stream_fails_after_checkpoint_loss(spark, tmp_path, monkeypatch):
    input_dir = add_files(tmp_path, api_requests=[make_request(1)])
    jobs.status_volume_stream(spark, input_dir, f"{input_dir}/out")
    simulate_checkpoint_loss(monkeypatch)
    with pytest.raises(RuntimeError, match="checkpoint .* is lost"):
        jobs.status_volume_stream(spark, input_dir, f"{input_dir}/out")


def test_single_export_file_is_repartitioned(spark, tmp_path, monkeypatch):
    partition_sizes = []
    original_extend = warehouse.extend_warehouse

    def spy_extend_warehouse(commit, df, *args):
        partition_sizes.extend(df.rdd.glom().map(len).collect())
        original_extend(commit, df, *args)

    monkeypatch.setattr(warehouse, "extend_warehouse", spy_extend_warehouse)
    input_dir = add_files(
        tmp_path,
        trip_exports=[make_export(row_id) for row_id in range(400)],
        code_lists=[],
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            jobs.warehouse_stream_load(spark, input_dir, f"{input_dir}/out").count()
            == 400
        )
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 100


def test_batch_with_enough_partitions_is_not_repartitioned(
    spark, tmp_path, monkeypatch
):
    input_dir = add_files(tmp_path, code_lists=[])
    num_files = 2 * spark.sparkContext.defaultParallelism
    for row_id in range(num_files):
        add_files(tmp_path, trip_exports=[make_export(row_id)])
    plans = capture_plans(spark, monkeypatch)
    assert (
        jobs.warehouse_stream_load(spark, input_dir, f"{input_dir}/out").count()
        == num_files
    )
    assert not any(plan.nodeName() == "RepartitionByExpression" for plan in plans)


def test_deduplication_joins_only_rows_with_duplicate_trip_ids(
    spark, tmp_path, monkeypatch
):
    joined_row_ids = []
    original_lookup = cleaning.lookup

    def spy_lookup(df, *args):
        joined_row_ids.append(
            [row_id for (row_id,) in collect_sorted_tuples(df, "row_id")]
        )
        return original_lookup(df, *args)

    monkeypatch.setattr(cleaning, "lookup", spy_lookup)
    batches = [
        [
            make_export(1),
            make_export(2, trip_id=None),
            make_export(3),
            make_export(4, trip_id=" T3"),
            make_export(5, arrival_time=None),
        ],
        [
            make_export(6, trip_id=None),
            make_export(7, trip_id="T5\xa0"),
            make_export(8),
            make_export(9),
            make_export(9),
            make_export(None),
        ],
        [],
    ]
    store = Store(spark, f"{add_files(tmp_path, code_lists=[])}/out")
    for rows in batches:
        services_df = jobs.warehouse_stream_load(
            spark, add_files(tmp_path, trip_exports=rows), store.location
        )
    # Duplicates with the same row_id tie for first occurrence, so both are kept.
    assert collect_sorted_tuples(services_df, "trip_id") == [
        ("T1",),
        ("T3",),
        ("T8",),
        ("T9",),
        ("T9",),
        ("TNone",),
    ]
    assert collect_sorted_tuples(
        store.read("quarantine"), "row_id", "reason", "first_row_id"
    ) == [
        (2, "incomplete", None),
        (4, "duplicate", 3),
        (5, "incomplete", None),
        (6, "duplicate", 2),
        (7, "duplicate", 5),
    ]
    assert joined_row_ids == [[3, 4], [6, 7, 9, 9], []]
