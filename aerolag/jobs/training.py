"""Train models, publish them for the scoring jobs and record run metadata."""

import dataclasses
import datetime as dt
import logging
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag import layouts
from aerolag.functions.flights import CLASSES
from aerolag.functions.values import checksum
from aerolag.jobs.features import SAMPLE_SEED, extract_features, import_features
from aerolag.models.classifier import DelayClassifier, ForestSettings, TrainingSet
from aerolag.models.evaluation import (
    Confusion,
    FoldResult,
    select_best_depth,
    cross_validate,
    score_labelled_rows,
)
from aerolag.models.inputs import filter_valid_training_rows
from aerolag.models.regressor import (
    REGRESSION_INPUT_COLUMNS,
    DelayRegressor,
    filter_regression_rows,
)
from aerolag.models.store import Published, get_classifier_store, get_regressor_store
from aerolag.operators.features import null_profile
from aerolag.session import cached
from aerolag.sources.catalog import read_table
from aerolag.sources.files import CommitMarker, validate_overwrite_path
from aerolag.sources.jsonl import read_external_jsonl
from aerolag.sources.tables import AppendLog, column_names, create_literal_df
from aerolag.workspace import Workspace

log = logging.getLogger(__name__)

TUNED_DEPTHS = (3, 5, 7)

_RUN_SCHEMA = (
    "run_id string, finished_at timestamp, training_source string, model_path string, model_version int, "
    "model_type string, features_column string, label_column string, prediction_column string, "
    "num_trees int, max_depth int, max_bins int, max_memory_mb int, seed bigint, "
    "imported_rows bigint, training_rows bigint, majority_share double, accuracy double"
)


class TrainingRun(NamedTuple):
    """A training result, with the model reloaded from storage and its confusion matrix on the training set."""

    run_id: str
    model: DelayClassifier
    confusion: Confusion


def training_runs(workspace: Workspace) -> AppendLog:
    return AppendLog(workspace.spark, workspace.path("models", "runs"), _RUN_SCHEMA)


def ready_marker(workspace: Workspace) -> CommitMarker:
    """Return the marker that stores the ID of the last completed retraining run."""
    return CommitMarker(workspace.spark, workspace.path("models", "ready"))


def publish_classifier(
    workspace: Workspace,
    features: DataFrame,
    settings: ForestSettings = ForestSettings(),
) -> int:
    """Fit the random forest on all valid rows, publish it as the current model and return its version."""
    model = DelayClassifier.fit(
        TrainingSet.encode(filter_valid_training_rows(features)), settings
    )
    return get_classifier_store(workspace).publish(model)


def train(
    workspace: Workspace,
    features: DataFrame,
    source: str,
    settings: ForestSettings = ForestSettings(),
) -> TrainingRun:
    """Train and publish a classifier, reload it as the scoring jobs do, evaluate it and record the run."""
    store = get_classifier_store(workspace)
    training_set = TrainingSet.encode(filter_valid_training_rows(features))
    published = store.load(store.publish(DelayClassifier.fit(training_set, settings)))
    confusion = Confusion.of(published.model.score_vectors(training_set.vectors))
    source_count = features.count()
    run_id = _record_run(workspace, published, source, source_count, confusion)
    log.info(
        "Trained on %d rows of %s and left out %d",
        confusion.rows,
        source,
        source_count - confusion.rows,
    )
    log.info(
        "Training accuracy is %.4f; the commonest class has %.4f",
        confusion.accuracy,
        confusion.majority_share,
    )
    log.info(
        "Rows per predicted class: %s",
        {label: confusion.predicted(label) for label in CLASSES},
    )
    return TrainingRun(run_id, published.model, confusion)


def _record_run(
    workspace: Workspace,
    published: Published[DelayClassifier],
    source: str,
    source_count: int,
    confusion: Confusion,
) -> str:
    forest = published.model.forest
    run = {
        "run_id": str(uuid.uuid4()),
        "finished_at": dt.datetime.now(dt.UTC),
        "training_source": source,
        "model_path": published.path,
        "model_version": published.version,
        "model_type": type(forest).__name__,
        "features_column": forest.getFeaturesCol(),
        "label_column": forest.getLabelCol(),
        "prediction_column": forest.getPredictionCol(),
        "num_trees": forest.getNumTrees,
        "max_depth": forest.getMaxDepth(),
        "max_bins": forest.getMaxBins(),
        "max_memory_mb": forest.getMaxMemoryInMB(),
        "seed": forest.getSeed(),
        "imported_rows": source_count,
        "training_rows": confusion.rows,
        "majority_share": confusion.majority_share,
        "accuracy": confusion.accuracy,
    }
    values = [run[name] for name in column_names(_RUN_SCHEMA)]
    training_runs(workspace).append(
        create_literal_df(workspace.spark, [values], _RUN_SCHEMA)
    )
    return run["run_id"]


def train_from_table(
    workspace: Workspace, table: str, settings: ForestSettings = ForestSettings()
) -> TrainingRun:
    return train(workspace, read_table(workspace, table), table, settings)


def train_from_file(
    workspace: Workspace, path: str, settings: ForestSettings = ForestSettings()
) -> TrainingRun:
    """Log a feature file's null counts and train directly from it, caching it so that it is parsed only once."""
    with cached(
        read_external_jsonl(workspace.spark, path, layouts.FEATURES)
    ) as features:
        null_counts = {
            row.column_name: row.null_count for row in null_profile(features).collect()
        }
        log.info("Columns with nulls: %s", null_counts)
        return train(workspace, features, path, settings)


def train_from_flights(
    workspace: Workspace,
    flights: DataFrame,
    fraction: float = 1.0,
    seed: int = SAMPLE_SEED,
    settings: ForestSettings = ForestSettings(),
) -> TrainingRun:
    """Extract and stage features from raw flights, then train on the staged data.

    The features are marked as pending until training succeeds, so a retry reuses them unless the flights or
    sampling parameters have changed. They are staged as Parquet, which is much faster to write and read than
    the bzip2 export.
    """
    path = workspace.path("features", "extracted")
    pending_marker = CommitMarker(
        workspace.spark, workspace.path("features", "awaiting_training")
    )
    fingerprint = f"fraction={float(fraction)} seed={seed} flights={flights.agg(checksum(flights.columns)).first()[0]}"
    if pending_marker.get() != fingerprint:
        pending_marker.clear()
        features = extract_features(flights, fraction, seed).select(
            layouts.FEATURES.columns
        )
        features.write.parquet(
            validate_overwrite_path(workspace.spark, path), mode="overwrite"
        )
        pending_marker.set(fingerprint)
    run = train(
        workspace,
        workspace.spark.read.schema(layouts.FEATURES.schema).parquet(path),
        path,
        settings,
    )
    pending_marker.clear()
    return run


def retrain(
    workspace: Workspace,
    feature_file: str,
    force: bool = False,
    settings: ForestSettings = ForestSettings(),
) -> TrainingRun | None:
    """Import a feature file and train from the new table. Skip if a model is ready, unless ``force`` is set."""
    marker = ready_marker(workspace)
    if force:
        marker.clear()
    if run_id := marker.get():
        log.info("The model of run %s is ready; nothing to do", run_id)
        return None
    run = train_from_table(
        workspace, import_features(workspace, feature_file).table, settings
    )
    marker.set(run.run_id)
    return run


def tune(
    workspace: Workspace,
    features: DataFrame,
    depths: Sequence[int] = TUNED_DEPTHS,
    settings: ForestSettings = ForestSettings(),
) -> list[FoldResult]:
    """Cross-validate the given tree depths, then refit with the best depth on all valid rows and publish."""
    candidates = {
        depth: dataclasses.replace(settings, max_depth=depth) for depth in depths
    }
    results = cross_validate(
        filter_valid_training_rows(features), list(candidates.values())
    )
    publish_classifier(workspace, features, candidates[select_best_depth(results)])
    return results


def evaluate_holdout(
    features: DataFrame,
    last_training_day: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train through the given day of the year and return predictions for later rows, without publishing the model."""
    valid_rows = filter_valid_training_rows(features)
    is_training = F.col("day_of_year") <= last_training_day
    training_set = TrainingSet.encode(valid_rows.filter(is_training))
    model = DelayClassifier.fit(training_set, settings)
    predictions = score_labelled_rows(model, valid_rows.filter(~is_training))
    train_metrics = Confusion.of(model.score_vectors(training_set.vectors))
    test_metrics = Confusion.of(predictions)
    log.info(
        "Training accuracy is %s and holdout accuracy %s",
        train_metrics.accuracy,
        test_metrics.accuracy,
    )
    log.info("Holdout rows per true and predicted class: %s", test_metrics.counts)
    return predictions


def train_regressor(
    workspace: Workspace,
    features: DataFrame,
    inputs: Sequence[str] = REGRESSION_INPUT_COLUMNS,
) -> float:
    """Train and publish a regressor and return its training RMSE in minutes."""
    model = DelayRegressor.fit(filter_regression_rows(features, inputs), inputs)
    get_regressor_store(workspace).publish(model)
    rmse = model.regression.summary.rootMeanSquaredError
    log.info("The regressor's training error is %.2f minutes", rmse)
    return rmse
