"""Change detection between two warehouse snapshots."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raillake.operators.joins import flag_candidates
from raillake.plans.warehouse.model import ENDPOINTS, LINE_KEY, SERVICE_COLUMNS, TABLES
from raillake.plans.warehouse.reading import PublishedWarehouse
from raillake.runtime import HIGH_COMPRESSION_CODEC, stage, run_concurrently

CHANGES_TABLE = "service_changes"
_KEY, *_COMPARED = SERVICE_COLUMNS
# The dimension attributes that each foreign key of the fact table resolves to.
_ATTRIBUTES_BY_FOREIGN_KEY = {
    "id_ligne": (*LINE_KEY, "type_train"),
    "id_source": ("nom_source",),
    **{
        f"id_gare_{endpoint}": (
            f"gare_{endpoint}",
            f"pays_{endpoint}",
            f"nom_pays_{endpoint}",
        )
        for endpoint in ENDPOINTS
    },
}
# Both endpoints reference the station dimension, so destination ids are compared together with origin ids.
_CANONICAL_FOREIGN_KEYS = {column: column for column in _ATTRIBUTES_BY_FOREIGN_KEY} | {
    "id_gare_destination": "id_gare_origine"
}


def find_change_candidates(
    old: PublishedWarehouse, new: PublishedWarehouse
) -> list[DataFrame]:
    """Return each warehouse's denormalised services that are missing or different in the other.

    The result may include a few unchanged services. Fact rows are compared first, and only the candidates are
    joined to the dimensions. Surrogate keys are not comparable across warehouses, so each distinct (old, new)
    id pair is resolved to its attributes and compared once for all services that share it.
    """
    sides = {"old": old, "new": new}
    fact_columns = [name for name in _COMPARED if name in TABLES["desserte"].columns]
    fact_struct = F.struct(*fact_columns, *_ATTRIBUTES_BY_FOREIGN_KEY)
    old_facts, new_facts = (
        warehouse.table("desserte").select(_KEY, fact_struct.alias(side))
        for side, warehouse in sides.items()
    )
    pairs = stage(
        old_facts.join(new_facts, _KEY, "full"),
        "paired-services",
        HIGH_COMPRESSION_CODEC,
    )
    facts_match = F.expr(
        " and ".join(
            [
                "old is not null",
                "new is not null",
                *(f"old.{n} <=> new.{n}" for n in fact_columns),
            ]
        )
    )
    paired_ids = stage(_get_distinct_id_pairs(pairs.filter(facts_match)), "paired-ids")
    comparisons = {
        column: partial(_find_changed_id_pairs, paired_ids, column, sides)
        for column in _CANONICAL_FOREIGN_KEYS.values()
    }
    changed_id_pairs = dict(
        zip(comparisons, run_concurrently(pairs.sparkSession, comparisons.values()))
    )
    flagged, may_differ = pairs, ~facts_match
    for column, canonical_key in _CANONICAL_FOREIGN_KEYS.items():
        flag = f"{column}_renamed"
        flagged = flag_candidates(
            flagged.withColumn("ids", _id_pair(column)),
            changed_id_pairs[canonical_key],
            "ids",
            flag,
        )
        may_differ |= F.col(flag)
    candidates = stage(
        flagged.filter(may_differ).select(pairs.columns),
        "differing-services",
        HIGH_COMPRESSION_CODEC,
    )
    return [
        warehouse.readable(candidates.select(_KEY, f"{side}.*"))
        for side, warehouse in sides.items()
    ]


def _id_pair(column: str) -> Column:
    return F.expr(f"struct(old.{column} as old, new.{column} as new)")


def _get_distinct_id_pairs(pairs: DataFrame) -> DataFrame:
    """Unpivot the foreign keys into distinct (old, new) ``ids``, with their canonical key in ``compared_as``."""
    stack_args = (
        arg
        for column, canonical_key in _CANONICAL_FOREIGN_KEYS.items()
        for arg in (F.lit(canonical_key), _id_pair(column))
    )
    return pairs.select(
        F.stack(F.lit(len(_CANONICAL_FOREIGN_KEYS)), *stack_args).alias(
            "compared_as", "ids"
        )
    ).distinct()


def _find_changed_id_pairs(
    paired_ids: DataFrame, column: str, sides: Mapping[str, PublishedWarehouse]
) -> DataFrame:
    """Return the ``ids`` pairs for foreign key ``column`` whose old and new dimension attributes differ."""
    id_pairs = paired_ids.filter(F.col("compared_as") == column).select("ids")
    attributes = _ATTRIBUTES_BY_FOREIGN_KEY[column]
    for side, warehouse in sides.items():
        resolved = warehouse.readable(
            id_pairs.withColumn(column, F.col("ids")[side]),
            *id_pairs.columns,
            *attributes,
        )
        id_pairs = resolved.select(*id_pairs.columns, F.struct(*attributes).alias(side))
    return stage(id_pairs.filter("not old <=> new").select("ids"), "renamings")


def diff_services(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per added, removed or changed service, with the changed column names and old and new values.

    Both inputs hold denormalised services. Values are compared exactly, using null-safe equality.
    """
    sides = (
        df.select(_KEY, F.struct(*_COMPARED).alias(side))
        for side, df in {"old": old, "new": new}.items()
    )
    changed_columns_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, null, '{name}')" for name in _COMPARED
    )
    return (
        next(sides)
        .join(next(sides), _KEY, "full")
        .filter("not old <=> new")
        .selectExpr(
            _KEY,
            "case when old is null then 'added' when new is null then 'removed' else 'changed' end as change_type",
            f"if(change_type = 'changed', concat_ws(',', {changed_columns_sql}), null) as changed_columns",
            *(
                f"{side}.{name} as {side}_{name}"
                for side in ("old", "new")
                for name in _COMPARED
            ),
        )
    )
