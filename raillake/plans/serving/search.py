"""Service search, pagination and lookup."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raillake.functions.numbers import ceil_div
from raillake.functions.text import matches_wildcards
from raillake.operators.ranking import with_row_number, get_top_rows
from raillake.plans.warehouse.reading import Warehouse
from raillake.runtime import run_concurrently

# Filters and their target columns. Pattern filters use lower-case wildcard matching; exact filters use equality.
PATTERN_FILTERS = {
    "ville_depart": "gare_origine",
    "ville_arrivee": "gare_destination",
    "type_train": "type_train",
}
EXACT_FILTERS = ("service_type", "pays_origine", "pays_destination")
FILTERS = (*PATTERN_FILTERS, *EXACT_FILTERS)
ANY_TEXT, ANY_VALUE = "%", ""

# The trip id breaks ties between services departing in the same minute, keeping pagination stable.
SORT_COLUMNS = ("heure_depart", "trip_id")
DEFAULT_LIMIT, MAX_LIMIT = 50, 500
# Pages that end beyond this position use a distributed sort instead of per-task heaps.
DEEP_POSITION = 10_000


@dataclass(frozen=True)
class Search:
    """Optional search filters and pagination parameters. A filter that is ``None`` or empty is ignored.

    ``ville_depart`` and ``ville_arrivee`` match a substring of the station name and ``type_train`` the
    whole train type. All three are case-insensitive and support ``%`` and ``_`` wildcards.
    ``service_type`` must match exactly, as must the country codes after upper-casing.
    """

    ville_depart: str | None = None
    ville_arrivee: str | None = None
    type_train: str | None = None
    service_type: str | None = None
    pays_origine: str | None = None
    pays_destination: str | None = None
    limit: int = DEFAULT_LIMIT
    offset: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.limit <= MAX_LIMIT:
            raise ValueError(f"The limit must be 1 to {MAX_LIMIT}, not {self.limit}.")
        if self.offset < 0:
            raise ValueError(f"The offset must not be negative, but is {self.offset}.")


def normalise_filters(get_raw_value: Callable[[str], Column]) -> dict[str, Column]:
    """Convert the raw user input for each filter to its canonical form.

    An unset pattern filter becomes ``ANY_TEXT`` and an unset exact filter becomes ``ANY_VALUE``.
    """
    raw_values = {name: F.coalesce(get_raw_value(name), F.lit("")) for name in FILTERS}

    def build_pattern(name: str, padding: Column) -> Column:
        return F.regexp_replace(
            F.concat(padding, F.lower(raw_values[name]), padding), "%+", ANY_TEXT
        )

    return {
        "ville_depart": build_pattern("ville_depart", F.lit(ANY_TEXT)),
        "ville_arrivee": build_pattern("ville_arrivee", F.lit(ANY_TEXT)),
        "type_train": build_pattern(
            "type_train", F.when(raw_values["type_train"] == "", ANY_TEXT).otherwise("")
        ),
        "service_type": raw_values["service_type"],
        "pays_origine": F.upper(raw_values["pays_origine"]),
        "pays_destination": F.upper(raw_values["pays_destination"]),
    }


def matching(services: DataFrame, search: Search) -> DataFrame:
    """Return the services that match every filter. Values are passed as literals, never interpolated into SQL."""
    for name, value in normalise_filters(
        lambda name: F.lit(getattr(search, name))
    ).items():
        if not getattr(search, name):
            continue
        if name in PATTERN_FILTERS:
            services = services.filter(
                matches_wildcards(F.lower(PATTERN_FILTERS[name]), value)
            )
        else:
            services = services.filter(F.col(name) == value)
    return services


def find_matches(warehouse: Warehouse, search: Search) -> DataFrame:
    """Return the ``SORT_COLUMNS`` of all matches, joining only the dimensions that the active filters need."""
    filter_columns = [
        PATTERN_FILTERS.get(name, name) for name in FILTERS if getattr(search, name)
    ]
    return matching(warehouse.services(*SORT_COLUMNS, *filter_columns), search).select(
        *SORT_COLUMNS
    )


def get_search_page(warehouse: Warehouse, search: Search) -> DataFrame:
    """Return one page of matches, each with its ``position`` in departure order and the ``total`` match count.

    The page's trip ids (at most ``MAX_LIMIT``) are collected first, and only those are joined to the dimensions.
    """
    matches = find_matches(warehouse, search)
    last_position = search.offset + search.limit
    ranked = (
        get_top_rows(matches, SORT_COLUMNS, last_position)
        if last_position <= DEEP_POSITION
        else with_row_number(matches, SORT_COLUMNS)
    )
    page_df = ranked.filter(
        F.col("position").between(search.offset + 1, last_position)
    ).select("position", "trip_id")
    page_rows, total = run_concurrently(
        matches.sparkSession, [page_df.collect, matches.count]
    )
    trip_ids = [trip_id for _, trip_id in sorted(page_rows)]
    position = (
        F.array_position(F.lit(trip_ids).cast("array<string>"), F.col("trip_id"))
        + search.offset
    )
    pagination_columns = position.alias("position"), F.lit(total).cast("bigint").alias(
        "total"
    )
    return warehouse.services(among=trip_ids).select(*pagination_columns, "*")


def paginate(services: DataFrame, page_size: int = 20) -> DataFrame:
    """Add each service's ``position`` in departure order and its ``page`` number."""
    if page_size < 1:
        raise ValueError("A page holds at least one service.")
    page = ceil_div(F.col("position"), page_size)
    return with_row_number(services, SORT_COLUMNS).select(
        "position", page.alias("page"), *services.columns
    )
