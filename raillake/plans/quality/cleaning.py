"""Clean flat trip records and track every rejected row.

Input rows have the 18 trip columns and a unique ``row_id``, of any sortable type, that defines their
ingestion order. Additional columns are passed through.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raillake.functions.clock import parse_time_of_day
from raillake.functions.numbers import divide_half_even, finite_or_null, parse_number
from raillake.functions.text import strip
from raillake.operators.dedup import keep_first
from raillake.operators.joins import lookup, split_candidates, union_all
from raillake.runtime import materialize
from raillake.sources.tables import TRIP_COLUMNS

DAY, NIGHT = "Jour", "Nuit"
TRACTION_TYPES = ("electrique", "diesel", "mixte")

MEASURE_COLUMNS = (
    "distance_km",
    "duration_h",
    "emission_gco2e_pkm",
    "total_emission_gco2e",
    "frequency_per_week",
)
# A trip missing any of these cannot be placed in the timetable.
REQUIRED_COLUMNS = (
    "trip_id",
    "origin_stop_name",
    "origin_country",
    "destination_stop_name",
    "destination_country",
    "departure_time",
    "arrival_time",
    "service_type",
)
# Columns whose missing values are counted in the quality metrics.
TRACKED_COLUMNS = (
    "origin_stop_name",
    "destination_stop_name",
    "departure_time",
    "arrival_time",
    "distance_km",
    "total_emission_gco2e",
)

DUPLICATE, INCOMPLETE = "duplicate", "incomplete"
# Optional input flag: false if the row's trip id is unique across this and earlier batches, otherwise true.
DUPLICATE_CANDIDATE_COLUMN = "_may_repeat"


@cache
def _strip_column(name: str) -> Column:
    return strip(F.col(name))


@cache
def _get_column_parsers() -> dict[str, Column]:
    """Return the parsing expressions to apply after trimming. Cached because nearly every job uses them."""
    service_types = F.create_map(
        *(F.lit(v) for label in (DAY, NIGHT) for v in (label.lower(), label))
    )
    traction = F.lower("traction")
    return {
        "service_type": F.try_element_at(service_types, F.lower("service_type")),
        "traction": F.when(traction.isin(*TRACTION_TYPES), traction),
        **{name: F.upper(name) for name in ("origin_country", "destination_country")},
        **{
            name: parse_time_of_day(F.col(name))
            for name in ("departure_time", "arrival_time")
        },
        **{name: parse_number(F.col(name)) for name in MEASURE_COLUMNS},
    }


def standardise(raw_df: DataFrame) -> DataFrame:
    """Trim all trip columns, normalise codes, and parse times and measures. No rows are dropped.

    Unparseable values become null. Measure columns may be strings or numeric.
    """
    dtypes = dict(raw_df.dtypes)
    if missing_columns := [name for name in TRIP_COLUMNS if name not in dtypes]:
        raise ValueError(f"Flat trips lack the column(s) {', '.join(missing_columns)}")
    numeric_columns = {
        n: finite_or_null(F.col(n).cast("double"))
        for n in MEASURE_COLUMNS
        if dtypes[n] != "string"
    }
    parser_inputs = {
        name: _strip_column(name)
        for name in _get_column_parsers()
        if name not in numeric_columns
    }
    text_columns = {
        name: _strip_column(name)
        for name in TRIP_COLUMNS
        if name not in _get_column_parsers()
    }
    # Trimming all columns in the first step would generate a method too large for the JVM to
    # compile, which makes cleaning more than twice as slow.
    return raw_df.withColumns(parser_inputs).withColumns(
        text_columns | _get_column_parsers() | numeric_columns
    )


def is_complete() -> Column:
    """Return whether a standardised row has a value in every required column."""
    return F.expr(" and ".join(f"{name} is not null" for name in REQUIRED_COLUMNS))


def deduplicate_trips(df: DataFrame, condition: Column) -> DataFrame:
    """Keep the earliest standardised row per trip, then filter on ``condition``.

    The condition is evaluated before the shuffle so that columns used only by it can be pruned.
    """
    deduplicated = keep_first(
        df.withColumn("_accepted", condition), ["trip_id"], ["row_id"]
    )
    return deduplicated.filter("_accepted").drop("_accepted")


def clean_trips(raw_df: DataFrame) -> DataFrame:
    """Standardise rows, keep the earliest per trip, then drop rows missing a required value."""
    return deduplicate_trips(standardise(raw_df), is_complete())


def flag_rejected_rows(
    df: DataFrame, seen_trips: DataFrame | None = None, staged: bool = False
) -> DataFrame:
    """Flag each standardised row with its rejection reason, if any.

    Adds ``reason`` (null for accepted rows), ``first_row_id`` for duplicates and ``missing_columns``
    for incomplete rows. ``seen_trips`` holds the ``trip_id`` and ``row_id`` of trips from earlier batches,
    which take precedence regardless of ``row_id``. Set ``staged`` when the input is cheap to rescan,
    so that nearly all rows without a duplicate can skip the shuffle. Rows marked as unique by
    :data:`DUPLICATE_CANDIDATE_COLUMN` skip the duplicate check entirely.
    """
    rows_to_check = (
        df.filter(DUPLICATE_CANDIDATE_COLUMN)
        if DUPLICATE_CANDIDATE_COLUMN in df.columns
        else df
    )
    # Wrap the join key in a struct to make the join null-safe.
    trip_key = F.struct("trip_id").alias("_trip")
    trip_stats = rows_to_check.groupBy(trip_key).agg(
        F.min("row_id").alias("_first"), F.count("*").alias("copies")
    )
    first_row_id = F.nullif("_first", "row_id")
    has_duplicates = F.col("copies") > 1
    if seen_trips is not None:
        prior_trips = seen_trips.select(
            trip_key, F.col("row_id").alias("_earlier")
        ).join(trip_stats, "_trip", "semi")
        trip_stats = trip_stats.join(prior_trips, "_trip", "left")
        first_row_id = F.coalesce("_earlier", first_row_id)
        has_duplicates = has_duplicates | F.isnotnull("_earlier")
    keyed = rows_to_check.select("*", trip_key)
    duplicate_keys = trip_stats.filter(has_duplicates).drop("copies")
    if staged:
        duplicate_keys = materialize(duplicate_keys)
        candidates, unique_rows = split_candidates(keyed, duplicate_keys, "_trip")
        annotated = union_all(
            [lookup(candidates, duplicate_keys, ["_trip"]), unique_rows]
        )
    else:
        annotated = lookup(keyed, duplicate_keys, ["_trip"])
    if DUPLICATE_CANDIDATE_COLUMN in df.columns:
        annotated = union_all(
            [annotated, df.filter(~F.col(DUPLICATE_CANDIDATE_COLUMN))]
        )
    missing_columns_sql = ", ".join(
        f"if({name} is null, '{name}', null)" for name in REQUIRED_COLUMNS
    )
    reason = F.when(first_row_id.isNotNull(), DUPLICATE).when(
        ~is_complete(), INCOMPLETE
    )
    return annotated.select(
        *df.columns,
        reason.alias("reason"),
        first_row_id.alias("first_row_id"),
        F.when(
            reason == INCOMPLETE, F.expr(f"concat_ws(',', {missing_columns_sql})")
        ).alias("missing_columns"),
    )


def compute_quality_metrics(
    flagged: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute rows read, rows kept, duplicates, missing values and retention rate, overall or per group.

    Missing values are counted after deduplication and before incomplete rows are dropped.
    """
    is_duplicate = F.col("reason").eqNullSafe(DUPLICATE)
    null_count = F.expr(" + ".join(f"int({name} is null)" for name in TRACKED_COLUMNS))
    counts = flagged.groupBy(*group_by).agg(
        F.count("*").alias("nb_lignes_lues"),
        F.count_if(~is_duplicate & is_complete()).alias("nb_lignes_chargees"),
        F.count_if(is_duplicate).alias("nb_doublons_supprimes"),
        F.coalesce(F.sum(F.when(~is_duplicate, null_count)), F.lit(0)).alias(
            "nb_valeurs_manquantes"
        ),
    )
    basis_points = divide_half_even(
        F.col("nb_lignes_chargees") * 10_000, F.col("nb_lignes_lues")
    )
    return counts.withColumn("taux_completude_pct", basis_points / 100)


def rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the rows rejected by cleaning, with the reason and their original values in ``raw``."""
    flagged = flag_rejected_rows(
        standardise(raw_df.withColumn("raw", F.struct(*TRIP_COLUMNS)))
    )
    return flagged.filter("reason is not null").drop(*TRIP_COLUMNS[1:])


def count_missing_values_by_file(raw_df: DataFrame) -> DataFrame:
    """Count absent and unparseable values per file and tracked column, after deduplication."""
    with_absent_flags = raw_df.withColumns(
        {f"{name}_absent": F.isnull(name) for name in TRACKED_COLUMNS}
    )
    null_flags = standardise(with_absent_flags).withColumns(
        {name: F.isnull(name) for name in TRACKED_COLUMNS}
    )
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("rows_checked"),
            F.count_if(f"{name}_absent").alias("absent"),
            (F.count_if(name) - F.count_if(f"{name}_absent")).alias("unreadable"),
        )
        for name in TRACKED_COLUMNS
    ]
    return (
        keep_first(null_flags, ["trip_id"], ["row_id"])
        .groupBy("file_name")
        .agg(F.array(column_stats).alias("columns"))
        .select("file_name", F.inline("columns"))
        .withColumn(
            "filled_pct",
            F.expr("100 * (rows_checked - absent - unreadable) / rows_checked"),
        )
    )
