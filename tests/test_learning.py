"""Test the modelling dataset, held-out model accuracy and model serving."""

import json
import math
import threading

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from raillake.plans.learning import jobs
from raillake.plans.learning.classes import CLASSES, PROBABILITY_COLUMNS, ClassModel
from raillake.plans.learning.dataset import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    TARGET,
    with_split,
)
from raillake.plans.learning.encoding import fit_encoding
from raillake.sources.store import Store
from raillake.streaming.jobs import frequency_predict_stream
from tests.support import (
    add_files,
    assert_matches_sql,
    collect_dicts,
    run_statement,
    stop,
    collect_sorted_tuples,
)

JOBS_BY_STATEMENT = {
    "dataset_profile": jobs.dataset_profile,
    "mean_frequency_by_type": jobs.mean_frequency_by_type,
    "baseline_error_metrics": jobs.baseline_error_metrics,
    "validated_requests": jobs.predict_request_validation,
    "encoded_requests": jobs.feature_encoding,
    "unseen_request_categories": jobs.unseen_request_categories,
}


@pytest.fixture(scope="module")
def exported(spark, larger_sample_dir, tmp_path_factory):
    """Export the modelling dataset for the larger sample and return its directory."""
    dataset_dir = str(tmp_path_factory.mktemp("dataset"))
    jobs.frequency_dataset(spark, larger_sample_dir, dataset_dir)
    return dataset_dir


@pytest.fixture(scope="module")
def dataset(larger_sample_dir):
    return pd.DataFrame(run_statement("frequency_dataset", larger_sample_dir))


@pytest.fixture(scope="module")
def forest(spark, exported, dataset, tmp_path_factory):
    """Train and save a random forest, and return its directory and the dataset with predictions."""
    model_dir = str(tmp_path_factory.mktemp("models"))
    return model_dir, dataset.merge(
        jobs.forest_frequency_model(spark, exported, model_dir).toPandas()
    )


@pytest.fixture(scope="module")
def odd_dataset(spark, tmp_path_factory):
    """Export a small dataset with constant features, singleton categories and edge-case operator names."""
    operators = ["", 'O\'Rail, "fast"', "two\nlines", "a=b", "true"]
    row_ids = np.arange(200)
    dataset_pdf = pd.DataFrame(
        {
            "trip_id": row_ids.astype(str),
            "service_type": "Jour",
            "distance_km": 10.0 * (row_ids % 11),
            "duree_h": 1.5,
            "type_train": np.minimum(row_ids, 9).astype(str),
            "nom_operateur": np.take(operators, row_ids % 5),
            "pays_origine": "FR",
            "pays_destination": "FR",
            "trajet_domestique": True,
            TARGET: row_ids % 5 + row_ids % 11 // 4,
        }
    )
    store = Store(spark, tmp_path_factory.mktemp("odd"))
    with store.commit() as commit:
        commit.export_csv(jobs.DATASET, spark.createDataFrame(dataset_pdf))
    return store.location, dataset_pdf


def assert_learned(scored_pdf, max_mae_ratio):
    train_pdf, test_pdf = (
        scored_pdf[scored_pdf.split == split] for split in ("train", "test")
    )
    assert (test_pdf.prediction - test_pdf[TARGET]).abs().mean() <= max_mae_ratio * (
        test_pdf[TARGET] - train_pdf[TARGET].mean()
    ).abs().mean()
    assert (
        scored_pdf.groupby([*NUMERIC_FEATURES, *CATEGORICAL_FEATURES])
        .prediction.nunique()
        .eq(1)
        .all()
    )


@pytest.mark.parametrize("name", JOBS_BY_STATEMENT)
def test_job_matches_sql(spark, sample_dir, name):
    assert_matches_sql(JOBS_BY_STATEMENT[name](spark, sample_dir), name, sample_dir)


def test_exported_dataset_round_trips(spark, larger_sample_dir, exported):
    assert_matches_sql(
        Store(spark, exported).read(jobs.DATASET),
        "frequency_dataset",
        larger_sample_dir,
    )


def test_split_has_expected_proportions_and_is_independent_of_storage(
    spark, larger_sample_dir, forest
):
    _, scored_pdf = forest
    assert dict(
        collect_sorted_tuples(jobs.dataset_split(spark, larger_sample_dir))
    ) == dict(zip(scored_pdf.trip_id, scored_pdf.split))
    expected = {"train": 0.7, "validation": 0.1, "test": 0.2}
    assert dict(scored_pdf.split.value_counts(normalize=True)) == pytest.approx(
        expected, abs=2 / math.sqrt(len(scored_pdf))
    )


def test_approximate_profile_is_within_tolerance(spark, exported, dataset):
    for row in collect_dicts(jobs.dataset_profile_approx(spark, exported)):
        values = dataset[row["column_name"]].dropna()
        assert row["filled"] == len(values)
        assert row["distinct_values"] == pytest.approx(
            values.nunique(), rel=0.05, abs=2
        )
        if row["column_name"] in (*NUMERIC_FEATURES, TARGET):
            for name, quantile in {"p25": 0.25, "p50": 0.5, "p75": 0.75}.items():
                assert (
                    (values < row[name]).mean() - 0.01
                    <= quantile
                    <= (values <= row[name]).mean() + 0.01
                )


def test_forest_beats_mean_baseline_and_predicts_within_target_range(forest, dataset):
    _, scored_pdf = forest
    assert len(scored_pdf) == len(dataset)
    assert_learned(scored_pdf, 0.7)
    assert scored_pdf.prediction.between(
        dataset[TARGET].min(), dataset[TARGET].max()
    ).all()


@pytest.mark.parametrize(
    ("job", "at_most"),
    [
        (jobs.ridge_frequency_model, 0.8),
        (jobs.boosted_frequency_model, 0.7),
        (jobs.neural_frequency_model, 0.8),
    ],
)
def test_other_regressors_beat_mean_baseline(spark, exported, dataset, job, at_most):
    assert_learned(dataset.merge(job(spark, exported).toPandas()), at_most)


def test_ridge_predictions_match_closed_form_solution(spark, odd_dataset):
    dataset_dir, dataset_pdf = odd_dataset
    scored_pdf = dataset_pdf.merge(
        jobs.ridge_frequency_model(spark, dataset_dir).toPandas()
    )
    is_train = scored_pdf.split == "train"
    numeric = scored_pdf[list(NUMERIC_FEATURES)]
    one_hot = pd.get_dummies(scored_pdf[list(CATEGORICAL_FEATURES)].astype(str))
    scaled = (numeric - numeric[is_train].mean()) / numeric[is_train].std(
        ddof=0
    ).replace(0, 1)
    design_matrix = np.column_stack(
        [np.ones(len(scored_pdf)), scaled, one_hot.loc[:, one_hot[is_train].any()]]
    )
    penalty = np.diag([0, *[0.1] * (design_matrix.shape[1] - 1)])
    weights = np.linalg.solve(
        design_matrix[is_train].T @ design_matrix[is_train] + penalty,
        design_matrix[is_train].T @ scored_pdf[TARGET][is_train],
    )
    assert scored_pdf.prediction.to_numpy() == pytest.approx(
        design_matrix @ weights, abs=1e-4
    )


def test_empty_input_returns_no_rows_and_fails_forest_training(spark, tmp_path):
    empty_data_dir = add_files(tmp_path, trip_exports=[], api_requests=[])
    assert (
        jobs.feature_encoding(spark, empty_data_dir).isEmpty()
        and jobs.frequency_class_model(spark, empty_data_dir).isEmpty()
    )
    with pytest.raises(ValueError, match="no rows"):
        jobs.forest_frequency_model(spark, empty_data_dir)


def test_encoding_handles_high_cardinality_features(spark):
    features = dict.fromkeys(NUMERIC_FEATURES, F.lit(1.0)) | dict.fromkeys(
        CATEGORICAL_FEATURES, F.lit("same")
    )
    features_df = spark.range(100_002).withColumns(
        features | {"nom_operateur": F.col("id").cast("string")}
    )
    encoding = fit_encoding(features_df.where("id > 0"))
    codes_df = encoding.apply(features_df).selectExpr("id", "codes[2] as code")
    assert encoding.category_counts == [1, 1, 100_001, 1, 1, 1]
    assert collect_sorted_tuples(
        codes_df.selectExpr("count(distinct code)", "max(code)", "max_by(id, code)")
    ) == [(100_002, 100_001, 0)]


def test_classifier_beats_baseline_and_saved_model_reproduces_probabilities(
    spark, exported, dataset, tmp_path
):
    scored_pdf = dataset.merge(
        jobs.frequency_class_model(spark, exported, str(tmp_path)).toPandas()
    )
    probabilities = scored_pdf[list(PROBABILITY_COLUMNS)].to_numpy()
    assert list(scored_pdf.frequency_class) == list(
        pd.cut(scored_pdf[TARGET], [-1, 2, 5, 7], labels=CLASSES)
    )
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert list(scored_pdf.predicted_class) == list(
        np.take(CLASSES, probabilities.argmax(axis=1))
    )

    one_hot_labels = np.equal.outer(list(scored_pdf.frequency_class), CLASSES)
    is_train = scored_pdf.split == "train"
    is_test = scored_pdf.split == "test"
    class_priors = one_hot_labels[is_train].mean(axis=0)
    accuracy = (scored_pdf.predicted_class == scored_pdf.frequency_class)[
        is_test
    ].mean()
    assert (
        len(scored_pdf) == len(dataset)
        and accuracy >= one_hot_labels[is_test][:, class_priors.argmax()].mean() + 0.05
    )
    assert (
        0.4
        <= ((probabilities - one_hot_labels)[is_test] ** 2).sum()
        / ((class_priors - one_hot_labels[is_test]) ** 2).sum()
        <= 0.85
    )

    store = Store(spark, tmp_path)
    assert store.read("class_accuracy").first().accuracy_test == pytest.approx(accuracy)
    first_row_pdf = dataset[:1][["trip_id", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES]]
    inference_df = spark.createDataFrame(
        pd.concat(
            [first_row_pdf, first_row_pdf.assign(trip_id="~", nom_operateur="new")]
        )
    )
    known_row, unseen_row = collect_sorted_tuples(
        ClassModel.load(store.snapshot()).predict(inference_df),
        "trip_id",
        *PROBABILITY_COLUMNS,
    )
    assert known_row[1:] == tuple(probabilities[0]) and sum(
        unseen_row[1:]
    ) == pytest.approx(1)


def test_prepared_training_data_supports_column_pruning(spark, odd_dataset):
    dataset_df = spark.createDataFrame(odd_dataset[1])
    prepared_df = jobs._prepare_training_data(dataset_df)
    assert collect_sorted_tuples(prepared_df) == collect_sorted_tuples(
        with_split(dataset_df)
    )
    plan = (
        prepared_df.select("distance_km")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "ReadSchema: struct<distance_km:double>" in plan


def test_batch_prediction_raises_if_specified_model_is_missing(
    spark, sample_dir, tmp_path
):
    with pytest.raises(FileNotFoundError, match="model"):
        jobs.frequency_predict_batch(spark, sample_dir, models=str(tmp_path))


def test_exploration_report_includes_feature_importances_of_saved_forest(
    spark, larger_sample_dir, exported, forest, tmp_path
):
    histograms_df = jobs.exploration_report(
        spark, exported, str(tmp_path), models=forest[0]
    )
    assert_matches_sql(histograms_df, "dataset_histograms", larger_sample_dir)
    importance_rows = collect_sorted_tuples(
        Store(spark, tmp_path).read("feature_importance")
    )
    assert importance_rows == collect_sorted_tuples(
        jobs.feature_importance(spark, exported, forest[0])
    )
    ranks, features, importances = zip(*importance_rows)
    assert (
        ranks == tuple(range(1, 21))
        and list(importances) == sorted(importances, reverse=True)
        and sum(importances) <= 1
    )
    assert {"distance_km", "duree_h", "type_train"} <= {
        feature.partition("=")[0] for feature in features[:10]
    }


def test_error_metrics_by_group_match_pandas(spark, exported, forest):
    model_dir, scored_pdf = forest
    group_metrics = collect_dicts(jobs.model_error_by_group(spark, exported, model_dir))
    assert (
        len(group_metrics)
        == scored_pdf[["pays_origine", "nom_operateur", "service_type"]].nunique().sum()
    )
    for row in group_metrics:
        group_pdf = scored_pdf[scored_pdf[row["feature"]] == row["group_value"]]
        errors = (group_pdf.prediction - group_pdf[TARGET])[group_pdf.split == "test"]
        error_metrics = (
            [errors.abs().mean(), errors.mean()] if len(errors) else [None, None]
        )
        expected = [
            len(group_pdf),
            100 * len(group_pdf) / len(scored_pdf),
            len(errors),
            *error_metrics,
        ]
        assert list(row.values())[2:] == pytest.approx(expected)
