"""Plans for training and evaluating the delay models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.flights import CLASSES
from aerolag.jobs import training
from aerolag.jobs.features import TRAINING_TABLE, land_feature_file
from aerolag.models import evaluation
from aerolag.models.classifier import DelayClassifier, TrainingSet
from aerolag.models.inputs import filter_valid_training_rows
from aerolag.models.regressor import filter_regression_rows
from aerolag.models.store import get_classifier_store, get_regressor_store
from aerolag.operators.requests import filter_scorable
from aerolag.session import materialize, ensure_parallelism
from aerolag.sources.catalog import register_table
from aerolag.sources.inputs import input_path, read_input, read_json_input
from aerolag.sources.tables import create_literal_df
from aerolag.workspace import Workspace

log = logging.getLogger(__name__)

# Day-of-year cutoff for the train/holdout split (80% of the year).
LAST_TRAINING_DAY = 292


def train_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on the catalog table, save it, and return its predictions for the training rows."""
    workspace = Workspace.scratch(spark)
    table = register_table(
        workspace, TRAINING_TABLE, input_path(data_dir, "training_features")
    )
    run = training.train_from_table(workspace, table)
    scored = evaluation.score_labelled_rows(
        run.model, filter_valid_training_rows(ensure_parallelism(spark.table(table)))
    )
    return scored.select("feature_id", "delay_class", "prediction")


def train_classifier_from_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on the landed feature file, and return a classification report."""
    workspace = Workspace.scratch(spark)
    path = land_feature_file(
        workspace, read_json_input(spark, data_dir, "feature_lines")
    )
    return _build_classification_report(
        spark, training.train_from_file(workspace, path).confusion
    )


def train_from_raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier from raw flights, and return a classification report."""
    run = training.train_from_flights(
        Workspace.scratch(spark), read_input(spark, data_dir, "flights")
    )
    return _build_classification_report(spark, run.confusion)


def retrain_and_record_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigger retraining twice and return the recorded runs. The second is skipped as a model already exists."""
    workspace = Workspace.scratch(spark)
    path = land_feature_file(
        workspace, read_json_input(spark, data_dir, "feature_lines")
    )
    training.retrain(workspace, path)
    training.retrain(workspace, path)
    param_columns = [
        "run_id",
        "training_source",
        "model_path",
        "num_trees",
        "max_depth",
    ]
    metric_columns = ["imported_rows", "training_rows", "majority_share", "accuracy"]
    return (
        training.training_runs(workspace).read().select(*param_columns, *metric_columns)
    )


def tune_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune ``max_depth`` by cross-validation, save the best model, and return the results per depth and fold."""
    results = training.tune(
        Workspace.scratch(spark), read_input(spark, data_dir, "training_features")
    )
    schema = "max_depth int, fold int, training_rows bigint, test_rows bigint, accuracy double"
    is_best_depth = F.col("max_depth") == evaluation.select_best_depth(results)
    return create_literal_df(spark, results, schema).withColumn("chosen", is_best_depth)


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first 80% of the year, and return predictions for the remaining holdout days."""
    features = read_input(spark, data_dir, "training_features")
    holdout_predictions = training.evaluate_holdout(features, LAST_TRAINING_DAY)
    return holdout_predictions.select("feature_id", "delay_class", "prediction")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance of each of the random forest's nine features."""
    model = DelayClassifier.fit(
        TrainingSet.encode(_read_training_rows(spark, data_dir))
    )
    rows = [
        (index, name, importance)
        for index, (name, importance) in enumerate(model.importances().items())
    ]
    return create_literal_df(
        spark, rows, "slot int, feature_name string, importance double"
    )


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and return six predictions from a seeded sample as a spot check."""
    training_rows = _read_training_rows(spark, data_dir)
    return evaluation.preview_predictions(
        DelayClassifier.fit(TrainingSet.encode(training_rows)), training_rows
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved classifier's monthly accuracy over the full flight history."""
    flights = ensure_parallelism(read_input(spark, data_dir, "flights"))
    return evaluation.monthly_backtest(_get_saved_classifier(spark, data_dir), flights)


def request_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict delay class probabilities for each scorable pending request."""
    tasks = filter_scorable(
        ensure_parallelism(read_input(spark, data_dir, "prediction_tasks"))
    )
    scored = _get_saved_classifier(spark, data_dir).score_requests(
        tasks, probabilities=True
    )
    return scored.select("task_id", "dep_delay", "probabilities", "prediction")


def rescore_served_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore served requests with a newly trained classifier, and flag the predictions that would change."""
    responses = read_json_input(spark, data_dir, "response_messages")
    rescored = materialize(
        evaluation.rescore_responses(_get_saved_classifier(spark, data_dir), responses)
    )
    log.info(
        "Share of changed answers: %s",
        rescored.agg(F.avg(F.col("changed").cast("int"))).first()[0],
    )
    return rescored


def train_delay_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the regressor, and return its predictions for the training rows."""
    workspace = Workspace.scratch(spark)
    features = read_input(spark, data_dir, "training_features")
    training.train_regressor(workspace, features)
    predictions = (
        get_regressor_store(workspace)
        .load()
        .model.predict(filter_regression_rows(ensure_parallelism(features)))
    )
    return predictions.select("feature_id", "arr_delay", "predicted_delay")


def _read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_training_rows(read_input(spark, data_dir, "training_features"))


def _get_saved_classifier(spark: SparkSession, data_dir: str) -> DelayClassifier:
    workspace = Workspace.scratch(spark)
    training.publish_classifier(
        workspace, read_input(spark, data_dir, "training_features")
    )
    return get_classifier_store(workspace).load().model


def _build_classification_report(
    spark: SparkSession, confusion: evaluation.Confusion
) -> DataFrame:
    rows = [
        (
            label,
            confusion.actual(label),
            confusion.predicted(label),
            confusion.correct(label),
        )
        for label in CLASSES
    ]
    schema = "delay_class double, actual_rows bigint, predicted_rows bigint, correct_rows bigint"
    return create_literal_df(spark, rows, schema)
