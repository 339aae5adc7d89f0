"""Batch replay of the searches and lookups in an access log.

Both the log and the warehouse are large, so searches are never cross-joined with services.
Identical searches are deduplicated, and services with the same filter values are grouped into one
profile. Each profile is then expanded, one filter at a time, into the filter values it satisfies,
and pruned to the combinations that occur in a search. Every step is an equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raillake.operators.joins import reset_partitioning, lookup
from raillake.operators.patterns import match_patterns
from raillake.operators.ranking import with_row_number
from raillake.plans.serving.search import (
    ANY_VALUE,
    DEFAULT_LIMIT,
    EXACT_FILTERS,
    FILTERS,
    MAX_LIMIT,
    SORT_COLUMNS,
    PATTERN_FILTERS,
    normalise_filters,
)
from raillake.runtime import repartition_small_scan, stage, run_concurrently

SEARCH_HANDLER = "/dessertes"
LOOKUP_PREFIX = "/dessertes/"
LOOKUP_HANDLER = LOOKUP_PREFIX + "{trip_id}"

SEARCHED_COLUMNS = (*PATTERN_FILTERS.values(), *EXACT_FILTERS)
HOURS = range(24)
_PROFILE_COLUMNS = tuple(f"own_{name}" for name in FILTERS)
_PRUNE_AFTER_FILTERS = ("ville_arrivee", "type_train", FILTERS[-1])


def parse_logged_searches(requests: DataFrame) -> DataFrame:
    """Return distinct search requests with normalised filters, page bounds and an ``accepted`` flag."""
    limit = F.coalesce("params.page_limit", F.lit(DEFAULT_LIMIT))
    offset = F.coalesce("params.page_offset", F.lit(0)).cast("bigint")
    filters = normalise_filters(lambda name: F.col(f"params.{name}"))
    return (
        requests.filter(F.col("handler") == SEARCH_HANDLER)
        .select(
            "request_id",
            (limit.between(1, MAX_LIMIT) & (offset >= 0)).alias("accepted"),
            (offset + 1).alias("first"),
            (offset + limit).alias("last"),
            *(value.alias(name) for name, value in filters.items()),
        )
        .distinct()
    )


def _build_filter_profiles(services: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select each service's value for every filter, normalised for comparison."""
    values = [*map(F.lower, PATTERN_FILTERS.values()), *map(F.col, EXACT_FILTERS)]
    return services.select(
        *passthrough_columns,
        *(value.alias(name) for value, name in zip(values, _PROFILE_COLUMNS)),
    )


def _stage_pattern_matches(searches: DataFrame, profiles: DataFrame) -> DataFrame:
    patterns = searches.select(F.explode(F.array(*PATTERN_FILTERS)).alias("pattern"))
    texts = profiles.select(
        F.explode(F.array(*_PROFILE_COLUMNS[: len(PATTERN_FILTERS)])).alias("text")
    )
    return stage(
        match_patterns(patterns.distinct(), texts.distinct()), "pattern-matches"
    )


def _match_filter_sets(
    profiles: DataFrame,
    searches: DataFrame,
    pattern_matches: DataFrame,
    also_equal: Sequence[str] = (),
) -> DataFrame:
    """Return one row per profile and distinct filter set in ``searches`` that it satisfies."""
    df = repartition_small_scan(profiles, *profiles.columns)
    join_keys = list(also_equal)
    for name, profile_column in zip(FILTERS, _PROFILE_COLUMNS):
        if name in PATTERN_FILTERS:
            df = lookup(
                df, pattern_matches.toDF(name, profile_column), [profile_column]
            )
        else:
            df = df.withColumn(
                name, F.explode(F.array(profile_column, F.lit(ANY_VALUE)))
            )
        join_keys.append(name)
        if name in _PRUNE_AFTER_FILTERS:
            df = lookup(df, searches.select(join_keys).distinct(), join_keys, "semi")
    # The unfiltered search matches every profile, which makes it a skewed key.
    return reset_partitioning(df.drop(*_PROFILE_COLUMNS))


def _stage_searches(requests: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Stage the logged searches and the distinct values of ``columns`` among the accepted ones."""
    logged_searches = stage(parse_logged_searches(requests), "logged-searches")
    return logged_searches, stage(
        logged_searches.filter("accepted").select(*columns).distinct(), "searches"
    )


def _with_totals(requests: DataFrame, services: DataFrame) -> DataFrame:
    (logged_searches, searches), profiles = run_concurrently(
        requests.sparkSession,
        [
            lambda: _stage_searches(requests, *FILTERS),
            lambda: stage(
                _build_filter_profiles(services).groupBy(*_PROFILE_COLUMNS).count(),
                "profiles",
            ),
        ],
    )
    totals = (
        _match_filter_sets(
            profiles, searches, _stage_pattern_matches(searches, profiles)
        )
        .groupBy(*FILTERS)
        .agg(F.sum("count").alias("total"))
    )
    return lookup(logged_searches, totals, FILTERS).withColumn(
        "total", F.when(F.col("accepted"), F.zeroifnull("total"))
    )


def search_totals(requests: DataFrame, services: DataFrame) -> DataFrame:
    """Return the match count for each logged search, or null if its page bounds are invalid."""
    return _with_totals(requests, services).select("request_id", "accepted", "total")


def unanswered_searches(requests: DataFrame, services: DataFrame) -> DataFrame:
    """Rank the normalised filter sets that return no results by request count."""
    zero_result_searches = reset_partitioning(
        _with_totals(requests, services).filter("total = 0")
    )
    counts = zero_result_searches.groupBy(*FILTERS).agg(
        F.count("*").alias("nb_requests")
    )
    return with_row_number(counts, [F.desc("nb_requests"), *FILTERS])


def search_pages(requests: DataFrame, services: DataFrame) -> DataFrame:
    """Return the requested page of services, with their positions, for each accepted search.

    A broad search matches much of the warehouse but returns few rows. Matches are therefore counted
    per departure hour first, and only the hour buckets that overlap a page are sorted.
    """
    hour = F.substring("heure_depart", 1, 2).try_cast("int")
    (logged_searches, pages), service_profiles = run_concurrently(
        requests.sparkSession,
        [
            lambda: _stage_searches(requests, *FILTERS, "first", "last"),
            lambda: stage(
                _build_filter_profiles(services, *SORT_COLUMNS).withColumn(
                    "hour", hour
                ),
                "catalogue",
            ),
        ],
    )
    hourly_counts = (F.expr(f"count_if(hour = {hour}) as in_{hour}") for hour in HOURS)
    profiles = stage(
        service_profiles.groupBy(*_PROFILE_COLUMNS).agg(*hourly_counts), "profiles"
    )
    pattern_matches = _stage_pattern_matches(pages, profiles)

    # Give each (filter set, hour) bucket a surrogate key, staged so that it is stable across retries.
    page_spans = stage(
        _find_page_hour_buckets(profiles, pages, pattern_matches), "page-spans"
    )
    buckets = page_spans.select(*FILTERS, "hour").distinct()
    buckets = stage(
        buckets.withColumn("hour_id", F.monotonically_increasing_id()), "hours"
    )
    candidates = lookup(
        _match_filter_sets(
            service_profiles, buckets, pattern_matches, also_equal=["hour"]
        ),
        buckets,
        [*FILTERS, "hour"],
    )
    ranked = with_row_number(
        candidates.select("hour_id", *SORT_COLUMNS),
        SORT_COLUMNS,
        "place",
        within=["hour_id"],
    )

    ranks_expr = "explode(sequence(greatest(first - before, 1), least(last - before, matches))) as place"
    request_buckets = lookup(
        logged_searches.filter("accepted"),
        lookup(page_spans, buckets, [*FILTERS, "hour"]),
        pages.columns,
        "inner",
    )
    # Force a sort-merge join: both sides are far larger than the planner estimates and must not be broadcast.
    return (
        request_buckets.selectExpr("request_id", "hour_id", "before", ranks_expr)
        .join(ranked.hint("merge"), ["hour_id", "place"])
        .selectExpr(
            "request_id", "before + place as position", "trip_id", "heure_depart"
        )
    )


def _find_page_hour_buckets(
    profiles: DataFrame, pages: DataFrame, pattern_matches: DataFrame
) -> DataFrame:
    """Return each ``hour`` a page overlaps, with match counts for that hour (``matches``) and earlier (``before``)."""
    hourly_counts = F.expr(
        f"array({', '.join(f'sum(in_{hour})' for hour in HOURS)}) as counts"
    )
    counts = (
        _match_filter_sets(profiles, pages, pattern_matches)
        .groupBy(*FILTERS)
        .agg(hourly_counts)
    )
    return (
        lookup(pages, counts, FILTERS, "inner")
        .selectExpr("*", "posexplode(counts) as (hour, matches)")
        .filter("matches > 0")
        .selectExpr(
            "* except (counts)",
            "aggregate(slice(counts, 1, hour), 0L, (a, b) -> a + b) as before",
        )
        .filter("before < last and before + matches >= first")
    )


def service_lookups(requests: DataFrame, services: DataFrame) -> DataFrame:
    """Return the service for each logged lookup by trip id, with ``found`` false if there is no match."""
    trip_id = F.substr("url_path", F.lit(len(LOOKUP_PREFIX) + 1))
    lookup_requests = requests.filter(F.col("handler") == LOOKUP_HANDLER).select(
        "request_id", trip_id.alias("trip_id")
    )
    results = lookup(
        lookup_requests.distinct(),
        services.withColumn("found", F.lit(True)),
        ["trip_id"],
    )
    return results.select(
        "request_id", F.isnotnull("found").alias("found"), *services.columns
    )
