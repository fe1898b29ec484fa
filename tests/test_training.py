import logging

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from aerolag.jobs import training
from aerolag.jobs.features import import_features, land_feature_file
from aerolag.models.classifier import ForestSettings
from aerolag.models.evaluation import select_best_depth
from aerolag.models.store import get_classifier_store
from aerolag.sources.inputs import read_input
from tests.support import collect_sorted_rows, collect_column

SMALL_FOREST = ForestSettings(num_trees=3, max_depth=2)


@pytest.fixture
def feature_file(spark, workspace, small_dir):
    return land_feature_file(workspace, read_input(spark, small_dir, "feature_lines"))


def stop(*_):
    raise OSError("stopped")


def test_retrain_skips_when_ready_and_reruns_when_forced_or_after_failure(
    workspace, feature_file, monkeypatch
):
    with pytest.raises(AnalysisException):
        training.retrain(workspace, workspace.path("missing"))
    first_run = training.retrain(workspace, feature_file, settings=SMALL_FOREST)
    assert training.retrain(workspace, feature_file) is None

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(training, "train_from_table", stop)
        training.retrain(workspace, feature_file, force=True)
    second_run = training.retrain(workspace, feature_file, settings=SMALL_FOREST)

    runs = collect_sorted_rows(
        training.training_runs(workspace).read(),
        "model_version",
        "run_id",
        "num_trees",
        "accuracy",
    )
    assert runs == [
        (1, first_run.run_id, 3, first_run.confusion.accuracy),
        (2, second_run.run_id, 3, second_run.confusion.accuracy),
    ]
    assert training.ready_marker(workspace).get() == second_run.run_id


def test_train_from_file_logs_null_columns_before_accuracy(
    workspace, feature_file, caplog
):
    with caplog.at_level(logging.INFO, "aerolag"):
        training.train_from_file(workspace, feature_file, SMALL_FOREST)
    assert caplog.text.index("Columns with nulls") < caplog.text.index(
        "Training accuracy"
    )


def test_train_from_flights_reuses_features_until_training_succeeds(
    spark, workspace, small_dir, monkeypatch
):
    flights_df = read_input(spark, small_dir, "flights")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(training, "train", stop)
        training.train_from_flights(workspace, flights_df)
    monkeypatch.setattr(training, "extract_features", stop)
    assert training.train_from_flights(
        workspace, flights_df, settings=SMALL_FOREST
    ).confusion.rows
    with pytest.raises(OSError):
        training.train_from_flights(workspace, flights_df)


def test_train_from_flights_reextracts_features_after_invalid_input(
    spark, workspace, small_dir
):
    flights_df = read_input(spark, small_dir, "flights")
    with pytest.raises(ValueError, match="no usable"):
        training.train_from_flights(
            workspace, flights_df.withColumn("carrier", F.lit(None).cast("string"))
        )
    assert training.train_from_flights(
        workspace, flights_df, settings=SMALL_FOREST
    ).confusion.rows


def test_train_from_table_succeeds_when_catalog_entry_is_missing(
    spark, workspace, feature_file
):
    table = import_features(workspace, feature_file).table
    spark.sql(f"DROP TABLE {table}")
    assert training.train_from_table(workspace, table, SMALL_FOREST).confusion.rows


def test_tune_publishes_model_with_best_depth(spark, workspace, small_dir):
    results = training.tune(
        workspace,
        read_input(spark, small_dir, "training_features"),
        [0, 3],
        SMALL_FOREST,
    )
    assert (
        get_classifier_store(workspace).load().model.forest.getMaxDepth()
        == select_best_depth(results)
        == 3
    )


def test_holdout_labels_do_not_leak_into_training(spark, small_dir):
    features_df = read_input(spark, small_dir, "training_features")
    flipped_labels_df = features_df.withColumn(
        "arr_delay", F.expr("IF(day_of_year > 200, -arr_delay, arr_delay)")
    )
    baseline_predictions_df, flipped_predictions_df = (
        training.evaluate_holdout(df, 200, SMALL_FOREST)
        for df in (features_df, flipped_labels_df)
    )
    assert min(collect_column(baseline_predictions_df, "day_of_year")) > 200
    assert collect_sorted_rows(
        baseline_predictions_df, "feature_id", "prediction"
    ) == collect_sorted_rows(flipped_predictions_df, "feature_id", "prediction")
