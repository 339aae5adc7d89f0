"""Validation rules that cleaned trips must pass before being loaded into the warehouse.

Parquet does not enforce the relational model's constraints, so they are checked here against each
value as it would be stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raillake.plans.quality.cleaning import deduplicate_trips, is_complete, standardise

# Warehouse column constraints.
NOT_NULL_COLUMNS = ("agency_name", "route_name", "train_type", "source_dataset")
MAX_LENGTH = {
    "trip_id": 150,
    "agency_name": 100,
    "route_name": 150,
    "train_type": 60,
    "origin_stop_name": 150,
    "destination_stop_name": 150,
    "source_dataset": 100,
}
COUNTRY_CODE_COLUMNS = ("origin_country", "destination_country")
# Decimal precision of each measure. The scale is always 2.
PRECISION = {
    "distance_km": 8,
    "duration_h": 5,
    "emission_gco2e_pkm": 6,
    "total_emission_gco2e": 10,
}
NON_NEGATIVE_COLUMNS = ("distance_km", "duration_h")
MAX_FREQUENCY = 7


class RuleViolationError(ValueError):
    """Raised when data violates a warehouse rule and the run is not allowed to quarantine it."""


@dataclass(frozen=True)
class Rule:
    """A validation rule for one column. ``broken_if`` is a SQL predicate; a null result passes."""

    name: str
    column: str
    broken_if: str


def _out_of_range_condition(measure: str) -> str:
    """Build the out-of-range predicate, with bounds offset by 0.005 for half-up rounding to two decimals."""
    upper_bound = f"{'9' * (PRECISION[measure] - 2)}.995d"
    lower_bound = "-0.005d" if measure in NON_NEGATIVE_COLUMNS else f"-{upper_bound}"
    return f"{measure} >= {upper_bound} or {measure} <= {lower_bound}"


RULES = (
    *(Rule("not_null", name, f"{name} is null") for name in NOT_NULL_COLUMNS),
    *(
        Rule("length", name, f"length({name}) > {max_length}")
        for name, max_length in MAX_LENGTH.items()
    ),
    *(Rule("length", name, f"length({name}) != 2") for name in COUNTRY_CODE_COLUMNS),
    *(Rule("range", name, _out_of_range_condition(name)) for name in PRECISION),
    Rule(
        "range",
        "frequency_per_week",
        f"rint(frequency_per_week) not between 0 and {MAX_FREQUENCY}",
    ),
    Rule(
        "same_station",
        "destination_stop_name",
        "origin_stop_name = destination_stop_name and origin_country = destination_country",
    ),
)


def violates_any_rule() -> Column:
    """Return whether a cleaned trip violates any rule. The result is never null."""
    return F.expr(f"({' or '.join(f'({rule.broken_if})' for rule in RULES)}) is true")


def violated_rules() -> Column:
    """Return the rules that a cleaned trip violates, as comma-separated ``rule:column`` pairs."""
    labels = (
        f"if({rule.broken_if}, '{rule.name}:{rule.column}', null)" for rule in RULES
    )
    return F.expr(f"concat_ws(',', {', '.join(labels)})")


def find_violations(raw_df: DataFrame) -> DataFrame:
    """Return one row per cleaned trip, violated rule and column."""
    flagged = standardise(raw_df).withColumn("broken", violated_rules())
    invalid_trips = deduplicate_trips(flagged, is_complete() & (F.col("broken") != ""))
    return invalid_trips.select(
        "row_id", "trip_id", F.explode(F.split("broken", ",")).alias("broken")
    ).select(
        "row_id",
        "trip_id",
        F.substring_index("broken", ":", 1).alias("rule"),
        F.substring_index("broken", ":", -1).alias("column_name"),
    )


def get_valid_trips(raw_df: DataFrame) -> DataFrame:
    """Return the cleaned trips that pass every rule."""
    return deduplicate_trips(standardise(raw_df), is_complete() & ~violates_any_rule())
