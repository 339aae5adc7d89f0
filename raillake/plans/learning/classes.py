"""Classify weekly frequency as low, medium or high, which is easier for decision makers to interpret than a number."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raillake.learners import ensembles
from raillake.plans.learning.dataset import (
    SEED,
    TARGET,
    TEST,
    VALIDATION,
    seeded_trip_hash,
    in_split,
)
from raillake.plans.learning.encoding import FeatureEncoding, fit_encoding
from raillake.plans.learning.models import load_metadata, save_metadata, with_features
from raillake.sources.store import Commit, Snapshot

CLASS_MODEL = "class_model"
# French labels for low, medium and high.
CLASSES = ("faible", "moyenne", "forte")
PROBABILITY_COLUMNS = tuple(f"p_{name}" for name in CLASSES)


@dataclass(frozen=True, eq=False)
class ClassModel:
    """Random forest frequency classifier. The classes start at 0 and at the two ``bounds``, in days per week."""

    bounds: list[int]
    encoding: FeatureEncoding
    forest: PipelineModel
    cuts: ensembles.Cuts = None

    @classmethod
    def fit(cls, train_df: DataFrame, bounds: list[int]) -> ClassModel:
        """Fit the feature encoding and classifier on training rows from the modelling table."""
        if not 0 < bounds[0] < bounds[1]:
            raise ValueError(
                f"The classes must begin at ascending, positive frequencies, not at {bounds}."
            )
        encoding = fit_encoding(train_df)
        encoded_df = encoding.apply(train_df).withColumns(
            {
                "label": _class_index(bounds).cast("double"),
                "draw": seeded_trip_hash("fit"),
            }
        )
        cuts = ensembles.learn_cuts(encoded_df)
        forest = ensembles.fit_class_forest(
            with_features(encoded_df, encoding, cuts), len(CLASSES), SEED
        )
        return cls(bounds, encoding, forest, cuts)

    @classmethod
    def load(cls, snapshot: Snapshot) -> ClassModel:
        """Load the classifier from a store snapshot."""
        metadata = load_metadata(snapshot, CLASS_MODEL)
        forest = ensembles.load(
            snapshot.spark, f"{snapshot.folder(CLASS_MODEL)}/parameters"
        )
        return cls(
            metadata["bounds"],
            FeatureEncoding.load(snapshot, metadata["encoding"]),
            forest,
            metadata.get("cuts"),
        )

    def save(self, commit: Commit) -> None:
        """Save the classifier with its encoding and bounds, overwriting the one in the store."""
        ensembles.save(
            commit.spark, self.forest, f"{commit.new_folder(CLASS_MODEL)}/parameters"
        )
        metadata = {"classes": CLASSES, "bounds": self.bounds, "cuts": self.cuts}
        save_metadata(commit, CLASS_MODEL, self.encoding, metadata)

    def true_class(self) -> Column:
        """Return the ground-truth class label for rows with a known frequency."""
        return F.lit(list(CLASSES))[_class_index(self.bounds)]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_class`` and the probability of each class. Ties resolve to the lower class."""
        features_df = with_features(self.encoding.apply(df), self.encoding, self.cuts)
        scored_df = ensembles.class_probabilities(features_df, self.forest)
        predicted_index = F.expr(
            "int(array_position(probabilities, array_max(probabilities))) - 1"
        )
        return scored_df.select(
            *df.columns,
            F.lit(list(CLASSES))[predicted_index].alias("predicted_class"),
            *(
                F.col("probabilities")[index].alias(name)
                for index, name in enumerate(PROBABILITY_COLUMNS)
            ),
        )


def compute_accuracies(predictions: DataFrame) -> DataFrame:
    """Return one row with the validation and test accuracy of ``predicted_class`` against ``frequency_class``."""
    is_correct = (F.col("predicted_class") == F.col("frequency_class")).cast("int")
    accuracies = (
        F.avg(F.when(in_split(split), is_correct)).alias(f"accuracy_{split}")
        for split in (VALIDATION, TEST)
    )
    return predictions.agg(*accuracies)


def _class_index(bounds: list[int]) -> Column:
    return sum((F.col(TARGET) >= bound).cast("int") for bound in bounds)
