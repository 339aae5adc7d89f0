"""Test the generic operators against brute-force references and under data skew."""

import math
import random
import re
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from raillake.operators import joins
from raillake.operators.dedup import keep_first
from raillake.operators.graph import cheapest_paths, connected_components
from raillake.operators.joins import prefiltered_semi_join, lookup, split_candidates
from raillake.operators.patterns import match_patterns
from raillake.operators.ranking import with_row_number
from raillake.operators.sequences import running_total, with_previous
from raillake.operators.spatial import nearest_within
from raillake.runtime import settings
from tests.support import find_component, shortest_paths, collect_sorted_tuples


def get_executed_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("split_above", [0, 10_000])
@pytest.mark.parametrize("within", [[], ["kind"]])
def test_rows_are_numbered_without_gaps(spark, within, split_above):
    kinds = ["hot"] * 400 + [None] * 50 + [f"rare{index % 9}" for index in range(50)]
    rows = [(kind, (index * 37) % 500) for index, kind in enumerate(kinds)]
    expected = {
        value: sum(
            other_value >= value
            for other_kind, other_value in rows
            if not within or other_kind == kind
        )
        for kind, value in rows
    }
    df = spark.createDataFrame(rows, "kind string, value int")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_row_number(
            df, [F.desc("value")], within=within, split_above=split_above
        )
        assert dict(collect_sorted_tuples(numbered_df, "value", "position")) == expected


def test_lag_and_running_total_span_block_boundaries(spark):
    times = {"a": [0, 1, 9, 10, 35, 70, 71, 72], "b": [5], "c": [3, 13]}
    df = spark.createDataFrame(
        [(key, time) for key in times for time in times[key]], "key string, time int"
    )
    block = F.floor(F.col("time") / 10)
    lagged_df = with_previous(df, ["key"], "time", block, ["time"])
    assert collect_sorted_tuples(
        lagged_df.selectExpr("key", "time", "previous.time as previous")
    ) == [
        (key, time, previous)
        for key in times
        for time, previous in zip(times[key], [None, *times[key]])
    ]
    assert collect_sorted_tuples(
        running_total(df, ["key"], "time", block, "time", "total")
    ) == [
        (key, time, total)
        for key in times
        for time, total in zip(times[key], accumulate(times[key]))
    ]


def test_duplicates_are_dropped_before_shuffle(spark, capsys):
    df = spark.range(1000).withColumn("key", F.when(F.col("id") > 900, F.col("id")))
    deduplicated_df = keep_first(df, ["key"], ["id"])
    assert collect_sorted_tuples(deduplicated_df, "id") == [
        (0,),
        *((value,) for value in range(901, 1000)),
    ]
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(deduplicated_df, capsys)
    )


def test_lookup_uses_skew_join_against_aggregated_table(spark, capsys):
    df = spark.range(60_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, large_table_conf):
        assert "skew=true" in get_executed_plan(
            lookup(df, df.groupBy("key").count(), ["key"]), capsys
        )


def test_connected_components_of_chains_stars_and_isolated_nodes(spark):
    chain = random.Random(1).sample(range(100, 250), 150)
    layers = {
        0: [*zip(chain, chain[1:]), *((7, leaf) for leaf in range(3, 30)), (40, 40)],
        1: [(1, 2), (2, 1)],
    }
    nodes = list(product(layers, [*range(45), *chain]))
    edges = [(layer, *edge) for layer in layers for edge in layers[layer]]
    # Disable partition coalescing so no task sees a whole chain, however small the graph becomes.
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        components_df = connected_components(
            spark.createDataFrame(nodes, "layer int, node bigint"),
            spark.createDataFrame(edges, "layer int, src bigint, dst bigint"),
            edges_per_task=4,
        )
    expected_components = {
        (layer, node): find_component(node, layers[layer]) for layer, node in nodes
    }
    assert collect_sorted_tuples(components_df) == sorted(
        (*key, min(members), len(members))
        for key, members in expected_components.items()
    )


@pytest.mark.parametrize(("chain_end", "shortcuts_after"), [(39, 6), (400, 1)])
def test_cheapest_paths_minimise_cost_then_hop_count(spark, chain_end, shortcuts_after):
    rng = random.Random(2)
    random_edges = [
        (rng.randrange(25), rng.randrange(25), rng.choice([0, 0, 1, 2, 9]))
        for _ in range(70)
    ]
    chain_edges = [
        (*endpoints, rng.randrange(3))
        for n in range(30, chain_end)
        for endpoints in ((n, n + 1), (n + 1, n))
    ]
    cycle_edges = [(500 + n, 500 + (n + 1) % 5, 0) for n in range(5)]
    edges = [
        *random_edges,
        *chain_edges,
        *cycle_edges,
        (0, 30, 1),
        (0, chain_end, 50),
        (35, 500, 1),
        (600, 0, 1),
    ]
    paths_df = cheapest_paths(
        spark.createDataFrame([(0, 0), (1, 99)], "layer int, node bigint"),
        spark.createDataFrame(
            [(0, *edge) for edge in edges],
            "layer int, src bigint, dst bigint, cost int",
        ),
        shortcuts_after,
    )
    expected = sorted(
        (0, node, *path) for node, path in shortest_paths(0, edges).items()
    )
    assert collect_sorted_tuples(paths_df) == [*expected, (1, 99, 0, 0)]


def reference_haversine_metres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return math.floor(
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
        + 0.5
    )


@pytest.mark.parametrize("crowded_above", [12, 1000])
def test_nearest_within_handles_pole_antimeridian_and_dense_areas(spark, crowded_above):
    rng = random.Random(3)

    def generate_points(count):
        dense_area = [
            (48 + rng.uniform(0, 0.012), 2 + rng.uniform(0, 0.02))
            for _ in range(count * 6)
        ]
        pole = [(rng.uniform(89.99, 90), rng.uniform(-180, 180)) for _ in range(count)]
        antimeridian = [
            (0.0, rng.choice([-1, 1]) * rng.uniform(179.99, 180)) for _ in range(count)
        ]
        return [*dense_area, *pole, *antimeridian, (0.0, 0.0), (-0.0, 0.0)]

    invalid_points = [(None, 2.0), (408.0, 2.0), (math.nan, 2.0)]
    sites = generate_points(25)
    query_points = [*generate_points(8), (10.0, 10.0)]
    expected = []
    for query_point in query_points:
        neighbours = sorted(
            (distance_m, site)
            for site, site_point in enumerate(sites)
            if (distance_m := reference_haversine_metres(query_point, site_point))
            <= 1000
        )
        expected.append(
            (*neighbours[0], len(neighbours)) if neighbours else (None, None, 0)
        )
    expected += [(None, None, 0)] * len(invalid_points)

    def make_points_df(id_column, points):
        rows = [(index, *point) for index, point in enumerate(points + invalid_points)]
        return spark.createDataFrame(rows, f"{id_column} int, lat double, lon double")

    nearest_df = nearest_within(
        make_points_df("id", query_points),
        make_points_df("site", sites),
        1000,
        crowded_above,
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            nearest_df, "id", "distance_m", "site", "candidates"
        )
    ] == expected


def test_pattern_join_matches_brute_force(spark):
    texts = {
        "".join(chars) for length in range(5) for chars in product("ab.", repeat=length)
    }
    texts |= {"valmerin central-gare", "valmerin nord", "é😀%_\\"}
    patterns = {
        "".join(chars)
        for length in range(4)
        for chars in product("a.%_", repeat=length)
    }
    patterns |= {
        "%merin central%",
        "val%nord",
        "%valm_rin%",
        "%😀%",
        "%\\",
        "%nowhere%",
    }
    expected = [
        (pattern, text)
        for pattern, text in product(sorted(patterns), sorted(texts))
        if re.fullmatch(
            "".join(
                {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in pattern
            ),
            text,
        )
    ]
    matches_df = match_patterns(
        spark.createDataFrame(list(zip(patterns)), "pattern string"),
        spark.createDataFrame(list(zip(texts)), "text string"),
    )
    assert collect_sorted_tuples(matches_df) == expected


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(joins, "SIEVE_BITS", 256)
    df = spark.range(1000).selectExpr("id", "string(nullif(id, 0)) as key")
    keys_df = df.filter("id < 20").select("key")
    candidates, non_candidates = (
        collect_sorted_tuples(split_df, "id")
        for split_df in split_candidates(df, keys_df, "key")
    )
    assert sorted(candidates + non_candidates) == collect_sorted_tuples(df, "id")
    assert (
        candidates[:20] == [(row_id,) for row_id in range(20)]
        and 20 < len(candidates) < 150
    )
    assert (
        collect_sorted_tuples(prefiltered_semi_join(df, keys_df, "key"), "id")
        == candidates[1:20]
    )
