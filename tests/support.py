"""Helpers for building test data and comparing results."""

import heapq
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from raillake.sources.tables import SCHEMAS, table_path
from raillake.statements import load_statement

NOON = datetime(2026, 6, 1, 12, tzinfo=timezone.utc)


def seconds_after_noon(seconds):
    """Return ``NOON`` offset by the given number of seconds."""
    return NOON + timedelta(seconds=seconds)


def make_export(row_id, **overrides):
    """Build a valid trip export row with optional field overrides."""
    return {
        "row_id": row_id,
        "file_name": "a.csv",
        "exported_at": NOON,
        "trip_id": f"T{row_id}",
        "agency_name": "Rail",
        "route_name": "Main line",
        "train_type": "Omnibus",
        "service_type": "Jour",
        "origin_stop_name": "Aval",
        "origin_country": "FR",
        "destination_stop_name": "Bourg",
        "destination_country": "FR",
        "departure_time": "08:00",
        "arrival_time": "09:00",
        "distance_km": "100",
        "duration_h": "1",
        "emission_gco2e_pkm": "4",
        "total_emission_gco2e": "400",
        "frequency_per_week": "5",
        "source_dataset": "test",
        "traction": None,
        **overrides,
    }


def make_request(request_id, **overrides):
    """Build an access log row with optional field overrides."""
    defaults = {
        "ts": NOON,
        "logged_at": NOON,
        "instance": "api",
        "http_method": "GET",
        "url_path": "/",
    }
    return {"request_id": request_id, **defaults, **overrides}


def make_scrape(seconds, value, metric="http_requests_total", instance="api", **labels):
    """Build a metric sample scraped the given number of seconds after ``NOON``."""
    return {
        "scraped_at": seconds_after_noon(seconds),
        "instance": instance,
        "metric": metric,
        "sample_value": value,
        **labels,
    }


def add_files(data_dir, **tables):
    """Append one Parquet file to each given raw table and return ``data_dir`` as a string."""
    for table, rows in tables.items():
        path = Path(table_path(data_dir, table))
        path.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
        # Write to a hidden file, then rename it, so a running stream never reads a partial file.
        pq.write_table(pa.Table.from_pylist(rows, schema), path / ".arriving")
        (path / ".arriving").rename(path / f"{len(list(path.iterdir()))}.parquet")
    return str(data_dir)


def read_raw_rows(data_dir, table):
    """Read all rows of a raw table as dictionaries."""
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def run_sql(sql, data_dir):
    """Run DuckDB SQL over the raw tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            if Path(table_path(data_dir, table)).exists():
                connection.register(table, pq.read_table(table_path(data_dir, table)))
        return connection.sql(sql).to_arrow_table()


def run_statement(statement_name, data_dir):
    """Run one of the library's SQL statements in DuckDB and return its rows as dictionaries."""
    return run_sql(load_statement(statement_name), data_dir).to_pylist()


def collect_dicts(df):
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(df, expected):
    """Assert that a DataFrame matches an Arrow table's columns, types and rows, ignoring row order."""
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_column = actual[field.name]
        expected_column = expected[field.name]
        assert (
            actual_column.is_null().to_pylist() == expected_column.is_null().to_pylist()
        ), field.name
        expected_values = expected_column.drop_null().to_pylist()
        if pa.types.is_floating(field.type):
            expected_values = pytest.approx(
                expected_values, rel=1e-9, abs=1e-9, nan_ok=True
            )
        assert actual_column.drop_null().to_pylist() == expected_values, field.name


def assert_matches_sql(df, statement_name, data_dir, **options):
    """Assert that a DataFrame matches the DuckDB result of one of the library's SQL statements."""
    assert_same_rows(df, run_sql(load_statement(statement_name, **options), data_dir))


def stop(*_arguments, **_options):
    """Raise ``InterruptedError`` to simulate a job being killed at the patched step."""
    raise InterruptedError("stopped")


def capture_plans(spark, monkeypatch):
    """Return a list that captures the optimised plan of each subsequent DataFrame write or checkpoint."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint

    def record_plan(df):
        plans.append(df._jdf.queryExecution().optimizedPlan())
        return df

    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(record_plan(df)))
    )
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    return plans


def count_scans(plans, dir_name):
    """Count the scans in ``plans`` of tables whose path contains ``dir_name``."""
    leaves = [
        plan_leaves.apply(i)
        for plan_leaves in (plan.collectLeaves() for plan in plans)
        for i in range(plan_leaves.size())
    ]
    paths = (
        leaf.relation().location().rootPaths()
        for leaf in leaves
        if leaf.nodeName() == "LogicalRelation"
    )
    return sum(f"/{dir_name}" in path.toString() for path in paths)


def shortest_paths(start, edges):
    """Run Dijkstra over ``(src, dst, cost)`` edges and return ``{node: (cost, hops)}``, breaking ties by fewest hops."""
    distances, queue = {}, [(0, 0, start)]
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = cost, hops
            for edge_cost, neighbour in [
                (edge_cost, dst) for src, dst, edge_cost in edges if src == node
            ]:
                heapq.heappush(queue, (cost + edge_cost, hops + 1, neighbour))
    return distances


def find_component(node, edges):
    """Return the connected component containing ``node``, treating ``(src, dst)`` edges as undirected."""
    return set(
        shortest_paths(
            node,
            [(*edge, 0) for src, dst in edges for edge in ((src, dst), (dst, src))],
        )
    )
