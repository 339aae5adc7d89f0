"""Entry points for exploring the modelling table, training models and scoring with them.

``location`` holds an exported modelling table, a published warehouse or raw exports. Models are saved
to the store at ``models`` and reports to the store at ``output``; both default to new scratch directories.
A model replaces the previous one only when its job has finished. Jobs that use a model load it from
``models``; if that is unset, they first fit the serving random forest, which is deterministic for a given input.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raillake.learners.ensembles import BINS
from raillake.operators.profile import estimated_profile, exact_profile, histograms
from raillake.plans.learning import classes, evaluation, scoring, tuning
from raillake.plans.learning.dataset import (
    TARGET,
    TRAIN,
    in_split,
    build_modelling_table,
    with_domestic_flag,
    with_split,
)
from raillake.plans.learning.encoding import EmptyTrainingSetError, fit_encoding
from raillake.plans.learning.models import (
    BOOSTED_TREES,
    FOREST,
    MODEL,
    NETWORK,
    RIDGE,
    Candidate,
    FrequencyModel,
    load_metadata,
    load_model,
)
from raillake.plans.warehouse.jobs import warehouse_refresh
from raillake.plans.warehouse.reading import open_stored_warehouse, open_warehouse
from raillake.runtime import materialize, stage
from raillake.sources.store import Store
from raillake.sources.tables import read_table

DATASET = "frequency_dataset"
HISTOGRAM_BINS = {TARGET: 8, "distance_km": 40, "duree_h": 40}
SERVING_DEPTH = 12
SERVING_FOREST = Candidate(FOREST, SERVING_DEPTH)


def _load_dataset(spark: SparkSession, location: str) -> DataFrame:
    snapshot = Store(spark, location).snapshot()
    return (
        snapshot.read(DATASET)
        if DATASET in snapshot
        else build_modelling_table(open_warehouse(spark, location))
    )


def _prepare_training_data(dataset: DataFrame) -> DataFrame:
    """Add ``split`` and stage the dataset in columnar format, since each training pass reads only a few columns."""
    return stage(with_split(dataset), "dataset")


def _fit_and_save(
    candidate: Candidate, dataset: DataFrame, models: str | None
) -> FrequencyModel:
    """Fit on the training split, save the model and return it reloaded from storage."""
    store = Store(dataset.sparkSession, models)
    with store.commit() as commit:
        candidate.fit(dataset.filter(in_split(TRAIN))).save(commit)
    return load_model(store.snapshot())


def _fit_and_score(
    candidate: Candidate, spark: SparkSession, location: str, models: str | None
) -> DataFrame:
    dataset = _prepare_training_data(_load_dataset(spark, location))
    return (
        _fit_and_save(candidate, dataset, models)
        .predict(dataset)
        .select("trip_id", "split", TARGET, "prediction")
    )


def train_serving_model(
    spark: SparkSession, location: str, models: str | None = None
) -> FrequencyModel:
    """Fit the serving random forest, save it and return it reloaded from storage."""
    return _fit_and_save(
        SERVING_FOREST, _prepare_training_data(_load_dataset(spark, location)), models
    )


def _load_or_train_model(
    spark: SparkSession, location: str, models: str | None
) -> FrequencyModel:
    return (
        load_model(Store(spark, models).snapshot())
        if models
        else train_serving_model(spark, location)
    )


def _with_predictions(dataset: DataFrame, models: str | None) -> DataFrame:
    if models:
        return load_model(Store(dataset.sparkSession, models).snapshot()).predict(
            with_split(dataset)
        )
    dataset = _prepare_training_data(dataset)
    return SERVING_FOREST.fit(dataset.filter(in_split(TRAIN))).predict(dataset)


def frequency_dataset(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Build the modelling table from the warehouse, export it as CSV and read it back."""
    with Store(spark, output).commit() as commit:
        return commit.export_csv(
            DATASET, build_modelling_table(open_stored_warehouse(spark, location))
        )


def exploration_report(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Write the source tables for the exploration charts and return the histograms.

    The report contains ``histograms``, ``mean_frequency_by_type`` and, if ``models`` holds a tree model,
    its ``feature_importance``.
    """
    dataset = materialize(
        _load_dataset(spark, location).select("type_train", *HISTOGRAM_BINS)
    )
    report_tables = {
        "histograms": histograms(dataset, HISTOGRAM_BINS).withColumnRenamed(
            "rows", "nb_dessertes"
        ),
        "mean_frequency_by_type": evaluation.mean_frequency_by_type(dataset),
    }
    snapshot = Store(spark, models).snapshot()
    if MODEL in snapshot and (model := load_model(snapshot)).has_trees:
        report_tables["feature_importance"] = model.importances()
    with Store(spark, output).commit() as commit:
        return commit.replace_all(report_tables)["histograms"]


def dataset_profile(spark: SparkSession, location: str) -> DataFrame:
    """Compute exact summary statistics for each column of the modelling table."""
    return exact_profile(_load_dataset(spark, location))


def dataset_profile_approx(spark: SparkSession, location: str) -> DataFrame:
    """Compute cheaper, approximate summary statistics for each column of the modelling table."""
    return estimated_profile(_load_dataset(spark, location))


def mean_frequency_by_type(spark: SparkSession, location: str) -> DataFrame:
    """Rank train types by their mean weekly frequency."""
    return evaluation.mean_frequency_by_type(_load_dataset(spark, location))


def dataset_split(spark: SparkSession, location: str) -> DataFrame:
    """Return each trip's train/validation/test assignment, shared by all models."""
    return with_split(_load_dataset(spark, location)).select("trip_id", "split")


def baseline_error_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Compute error metrics for the group-mean baselines that a trained model must outperform."""
    return evaluation.group_mean_baselines(_load_dataset(spark, location))


def predict_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate the body of each logged prediction request."""
    requests_df = scoring.prediction_requests(
        read_table(spark, data_dir, "api_requests")
    )
    return scoring.validate(requests_df).drop("ts")


def _load_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_domestic_flag(
        predict_request_validation(spark, data_dir).filter(
            F.col("outcome") == scoring.OK
        )
    )


def feature_encoding(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Encode each valid logged request with scales and categories fitted on the full dataset."""
    try:
        encoding = fit_encoding(_load_dataset(spark, location or data_dir))
    except EmptyTrainingSetError:
        return spark.createDataFrame(
            [], "request_id bigint, feature string, encoded double"
        )
    return encoding.explain(_load_valid_requests(spark, data_dir), "request_id")


def unseen_request_categories(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """List the operators, train types and countries that appear in requests but not in the modelling table."""
    return evaluation.unseen_categories(
        _load_valid_requests(spark, data_dir),
        _load_dataset(spark, location or data_dir),
    )


def ridge_frequency_model(
    spark: SparkSession, location: str, models: str | None = None, alpha: float = 0.1
) -> DataFrame:
    """Fit and save the ridge regression baseline, and score every service with it."""
    return _fit_and_score(Candidate(RIDGE, alpha), spark, location, models)


def forest_frequency_model(
    spark: SparkSession,
    location: str,
    models: str | None = None,
    max_depth: int = SERVING_DEPTH,
    bins: int = BINS,
) -> DataFrame:
    """Fit and save the serving random forest, and score every service with it.

    Each numeric feature has ``bins - 1`` candidate split thresholds, at evenly spaced quantiles.
    """
    return _fit_and_score(Candidate(FOREST, max_depth, bins), spark, location, models)


def boosted_frequency_model(
    spark: SparkSession,
    location: str,
    models: str | None = None,
    max_depth: int = 6,
    bins: int = BINS,
) -> DataFrame:
    """Fit and save gradient-boosted trees, and score every service with them."""
    return _fit_and_score(
        Candidate(BOOSTED_TREES, max_depth, bins), spark, location, models
    )


def neural_frequency_model(
    spark: SparkSession,
    location: str,
    models: str | None = None,
    hidden_units: int = 32,
) -> DataFrame:
    """Fit and save a small neural network, and score every service with it."""
    return _fit_and_score(Candidate(NETWORK, hidden_units), spark, location, models)


def frequency_class_model(
    spark: SparkSession,
    location: str,
    models: str | None = None,
    medium_from: int = 3,
    high_from: int = 6,
) -> DataFrame:
    """Fit and save a low/medium/high weekly frequency classifier, and classify every service with it.

    Validation and test accuracy are saved alongside the model as ``class_accuracy``.
    """
    dataset = _prepare_training_data(_load_dataset(spark, location))
    store = Store(spark, models)
    base_columns = ["trip_id", "split", "frequency_class", "predicted_class"]
    try:
        fitted_model = classes.ClassModel.fit(
            dataset.filter(in_split(TRAIN)), [medium_from, high_from]
        )
    except EmptyTrainingSetError:
        fields = [
            *(f"{name} string" for name in base_columns),
            *(f"{name} double" for name in classes.PROBABILITY_COLUMNS),
        ]
        return spark.createDataFrame([], ", ".join(fields))
    with store.commit() as commit:
        fitted_model.save(commit)
        model = classes.ClassModel.load(commit)
        classified_df = model.predict(dataset).withColumn(
            "frequency_class", model.true_class()
        )
        classified_df = materialize(
            classified_df.select(*base_columns, *classes.PROBABILITY_COLUMNS)
        )
        commit.replace("class_accuracy", classes.compute_accuracies(classified_df))
    return classified_df


def grid_search_scores(spark: SparkSession, location: str) -> DataFrame:
    """Cross-validate the hyperparameter grid of all four model families and flag the best setting for each."""
    train_df = materialize(
        with_split(_load_dataset(spark, location)).filter(in_split(TRAIN))
    )
    return tuning.trial_table(spark, tuning.cross_validate(train_df))


def model_training_run(
    spark: SparkSession,
    location: str,
    models: str | None = None,
    choose_by: str = "mae_test",
    families_at_once: int = 4,
) -> DataFrame:
    """Tune and compare the four model families; save the best model, its metadata and the ``comparison`` table."""
    dataset = _prepare_training_data(_load_dataset(spark, location))
    best_model, metrics = tuning.compare_families(
        dataset, tuning.GRID, choose_by, families_at_once
    )
    with Store(spark, models).commit() as commit:
        best_model.save(commit, {"chosen_by": choose_by, "metrics": metrics})
        return commit.export_csv(
            "comparison", spark.createDataFrame(metrics, tuning.COMPARISON_SCHEMA)
        )


def feature_importance(
    spark: SparkSession, location: str, models: str | None = None, top: int = 20
) -> DataFrame:
    """Return the saved tree model's ``top`` encoded features by importance."""
    return _load_or_train_model(spark, location, models).importances(top)


def model_error_by_group(
    spark: SparkSession, location: str, models: str | None = None
) -> DataFrame:
    """Compute model error by country and operator to check whether it is higher for small groups."""
    return evaluation.errors_by_group(
        _with_predictions(_load_dataset(spark, location), models)
    )


def underserved_lines(
    spark: SparkSession, location: str, models: str | None = None
) -> DataFrame:
    """Rank the warehouse's lines by how far their actual frequency falls below the predicted frequency."""
    dataset = build_modelling_table(open_warehouse(spark, location), "nom_ligne")
    return evaluation.underserved_lines(_with_predictions(dataset, models))


def frequency_predict(spark: SparkSession, models: str, body: str) -> DataFrame:
    """Predict the weekly frequency of one hypothetical service from a JSON request body."""
    model = load_model(Store(spark, models).snapshot())
    prediction_df = scoring.answer(
        model, spark.createDataFrame([(body,)], "body string")
    )
    return prediction_df.select("outcome", "bad_field", "frequence_semaine_predite")


def frequency_predict_batch(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score the logged prediction requests and write ``predictions`` and ``rejected_requests``."""
    predictions_df = _store_predictions(
        _load_or_train_model(spark, data_dir, models), data_dir, Store(spark, output)
    )
    return predictions_df.select(
        "request_id", "accepted", "trajet_domestique", "frequence_semaine_predite"
    )


def model_release(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    models: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Train all model families, deploy the best model to ``models``, and score the logged requests with it.

    Training reads ``warehouse``, falling back to the exports in ``data_dir``. ``predictions`` and
    ``rejected_requests`` are written as in ``frequency_predict_batch``. Each returned prediction includes
    the model's name and test error.
    """
    model_store = Store(spark, models)
    model_training_run(spark, warehouse or data_dir, model_store.location)
    snapshot = model_store.snapshot()
    (best_metrics,) = (
        metrics
        for metrics in load_metadata(snapshot, MODEL)["metrics"]
        if metrics["chosen"]
    )
    predictions_df = _store_predictions(
        load_model(snapshot), data_dir, Store(spark, output)
    ).filter("accepted")
    test_error = F.lit(best_metrics["mae_test"]).cast("double").alias("mae_test")
    return predictions_df.select(
        "request_id",
        "type_train",
        "modele",
        "setting",
        test_error,
        "frequence_semaine_predite",
    )


def _store_predictions(model: FrequencyModel, data_dir: str, store: Store) -> DataFrame:
    scored_df = scoring.answer(
        model,
        scoring.prediction_requests(read_table(store.spark, data_dir, "api_requests")),
    )
    with store.commit() as commit:
        stored_df = commit.replace(
            "predictions",
            scored_df.withColumn("accepted", F.col("outcome") == scoring.OK),
        )
        commit.replace(
            "rejected_requests",
            stored_df.filter("not accepted").select(
                "request_id", "outcome", "bad_field"
            ),
        )
    return stored_df


def retrain_after_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    models: str | None = None,
    gtfs_location: str | None = None,
    night_location: str | None = None,
    run_at: datetime | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Refresh the warehouse from the feeds, then replace the dataset and the random forest in ``models``.

    Returns the new model's test error per data source, alongside that of a mean-prediction baseline.
    """
    warehouse = Store(spark, warehouse).location
    warehouse_refresh(
        spark, data_dir, warehouse, gtfs_location, night_location, run_at, run_id
    )
    dataset = _prepare_training_data(
        build_modelling_table(open_warehouse(spark, warehouse), "nom_source")
    )
    model = SERVING_FOREST.fit(dataset.filter(in_split(TRAIN)))
    scored_df = stage(
        model.predict(dataset).select("nom_source", "split", TARGET, "prediction"),
        "scored",
    )
    with Store(spark, models).commit() as commit:
        commit.export_csv(DATASET, dataset.drop("nom_source", "split"))
        model.save(
            commit,
            {"metrics": [evaluation.held_out_metrics(scored_df).first().asDict()]},
        )
        return commit.replace(
            "errors_by_source", evaluation.errors_by_source(scored_df)
        )
