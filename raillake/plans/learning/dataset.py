"""Build the modelling table and split it into training, validation and test sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raillake.plans.warehouse.reading import Warehouse, cast_decimals_to_double

TARGET = "frequence_semaine"
NUMERIC_FEATURES = ("distance_km", "duree_h")
CATEGORICAL_FEATURES = (
    "service_type",
    "type_train",
    "nom_operateur",
    "pays_origine",
    "pays_destination",
    "trajet_domestique",
)
DATASET_COLUMNS = (
    "trip_id",
    "service_type",
    *NUMERIC_FEATURES,
    "traction",
    *CATEGORICAL_FEATURES[1:],
    TARGET,
)

SEED = 42
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"


def with_domestic_flag(df: DataFrame) -> DataFrame:
    """Add ``trajet_domestique``, true when the origin and destination country codes match exactly."""
    return df.withColumn(
        "trajet_domestique", F.col("pays_origine") == F.col("pays_destination")
    )


def build_modelling_table(warehouse: Warehouse, *extra_columns: str) -> DataFrame:
    """Return one row per service, dropping those with a missing distance, duration or frequency."""
    columns = (*DATASET_COLUMNS, *extra_columns)
    services_df = warehouse.services(
        *(name for name in columns if name != "trajet_domestique")
    )
    complete_df = cast_decimals_to_double(services_df).dropna(
        subset=[*NUMERIC_FEATURES, TARGET]
    )
    return with_domestic_flag(complete_df).select(*columns)


def seeded_trip_hash(salt: str, seed: int = SEED) -> Column:
    """Return a deterministic 64-bit hash of ``trip_id``. Different salts give independent hashes.

    The hash does not depend on storage order, cluster size or other rows.
    """
    return F.xxhash64("trip_id", F.lit(salt), F.lit(seed))


def with_split(dataset: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``split``, assigning about 70% of trips to training, 10% to validation and 20% to test."""
    bucket = F.pmod(seeded_trip_hash("split", seed), F.lit(10))
    return dataset.withColumn(
        "split", F.when(bucket < 7, TRAIN).when(bucket < 8, VALIDATION).otherwise(TEST)
    )


def in_split(split_name: str) -> Column:
    """Return a predicate matching rows in the given split."""
    return F.col("split") == split_name
