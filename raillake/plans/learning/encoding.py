"""Feature preprocessing fitted before model training: standardisation and categorical encoding."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raillake.operators.joins import lookup
from raillake.operators.ranking import with_row_number
from raillake.plans.learning.dataset import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from raillake.runtime import stage, run_concurrently
from raillake.sources.store import Commit, Snapshot


@dataclass(frozen=True, eq=False)
class FeatureEncoding:
    """Standardise numeric features and one-hot encode categorical ones. Unseen categories have no indicator.

    ``categories`` is an arbitrarily large lookup table from ``feature`` and ``level`` to a zero-based ``code``.
    """

    means: dict[str, float]
    scales: dict[str, float]
    category_counts: list[int]
    categories: DataFrame

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the model input arrays: ``numbers`` (standardised values) and ``codes`` (category indices).

        Unseen categories map to the index after the last known category.
        """
        encoded_df = df
        for name in CATEGORICAL_FEATURES:
            lookup_df = self.categories.filter(F.col("feature") == name).selectExpr(
                "level", f"code as {name}_code"
            )
            encoded_df = lookup(
                encoded_df.withColumn("level", F.col(name).cast("string")),
                lookup_df,
                ["level"],
            )
        codes_sql = ", ".join(
            f"coalesce({name}_code, {count})"
            for name, count in zip(CATEGORICAL_FEATURES, self.category_counts)
        )
        numbers_sql = ", ".join(map(self._standardised, NUMERIC_FEATURES))
        return encoded_df.selectExpr(
            *df.columns,
            f"array({numbers_sql}) as numbers",
            f"array({codes_sql}) as codes",
        )

    def explain(self, df: DataFrame, key: str) -> DataFrame:
        """Return ``encoded`` values in long format, one row per ``key`` and ``feature``, omitting zero indicators."""
        stack_args = [
            f"'{name}', string(null), {self._standardised(name)}"
            for name in NUMERIC_FEATURES
        ]
        stack_args += [f"'{name}', string({name}), 1d" for name in CATEGORICAL_FEATURES]
        stacked_df = df.selectExpr(
            key,
            f"stack({len(stack_args)}, {', '.join(stack_args)}) as (feature, level, encoded)",
        )
        encoded_df = lookup(stacked_df, self.categories, ["feature", "level"])
        encoded_df = encoded_df.filter(
            F.col("feature").isin(*NUMERIC_FEATURES) | F.isnotnull("code")
        )
        return encoded_df.selectExpr(
            key, "concat_ws('=', feature, level) as feature", "encoded"
        )

    def feature_names(self) -> DataFrame:
        """Return each encoded ``feature`` (e.g. ``service_type=Nuit``) and its ``index``, numeric features first."""
        offsets = zip(
            CATEGORICAL_FEATURES,
            accumulate(self.category_counts, initial=len(NUMERIC_FEATURES)),
        )
        offsets_sql = ", ".join(f"'{name}', {offset}" for name, offset in offsets)
        indicators_df = self.categories.selectExpr(
            f"map({offsets_sql})[feature] + code", "concat(feature, '=', level)"
        )
        numeric_df = self.categories.sparkSession.range(0, 1, 1, 1).select(
            F.posexplode(F.lit(list(NUMERIC_FEATURES)))
        )
        return numeric_df.union(indicators_df).toDF("index", "feature")

    def save(self, commit: Commit, table: str) -> dict[str, object]:
        """Write the categories to ``table`` and return the encoding parameters for the model's metadata."""
        commit.replace(table, self.categories)
        return {**vars(self), "categories": table}

    @classmethod
    def load(
        cls, snapshot: Snapshot, metadata: Mapping[str, object]
    ) -> FeatureEncoding:
        """Load an encoding using the metadata returned by :meth:`save`."""
        return cls(**{**metadata, "categories": snapshot.read(metadata["categories"])})

    def _standardised(self, name: str) -> str:
        return f"({name} - {self.means[name]!r}d) / {self.scales[name]!r}d"


class EmptyTrainingSetError(ValueError):
    """Raised when the training set has no rows."""


def fit_encoding(df: DataFrame) -> FeatureEncoding:
    """Compute means and population standard deviations (1 for constant features), and index the categories."""
    levels_sql = ", ".join(f"'{name}', string({name})" for name in CATEGORICAL_FEATURES)
    levels_df = df.selectExpr(
        f"stack({len(CATEGORICAL_FEATURES)}, {levels_sql}) as (feature, level)"
    ).distinct()

    def index_categories() -> tuple[DataFrame, dict[str, int]]:
        indexed_df = with_row_number(levels_df, ["level"], "code", within=["feature"])
        staged_df = stage(
            indexed_df.selectExpr("feature", "level", "int(code - 1) as code"),
            "categories",
        )
        return staged_df, dict(staged_df.groupBy("feature").count().collect())

    stats_df = df.agg(
        *(
            F.array(F.avg(name), F.stddev_pop(name)).alias(name)
            for name in NUMERIC_FEATURES
        )
    )
    (categories_df, counts), stats = run_concurrently(
        df.sparkSession, [index_categories, stats_df.first]
    )
    if not counts:
        raise EmptyTrainingSetError("There are no rows to learn from.")
    return FeatureEncoding(
        means={
            name: _round_for_determinism(stats[name][0]) for name in NUMERIC_FEATURES
        },
        scales={
            name: _round_for_determinism(stats[name][1]) or 1.0
            for name in NUMERIC_FEATURES
        },
        category_counts=[counts[name] for name in CATEGORICAL_FEATURES],
        categories=categories_df,
    )


def _round_for_determinism(value: float) -> float:
    """Round to 11 significant digits, since the trailing digits depend on task completion order."""
    return float(f"{value:.11g}")
