"""Tests for model plans: rows are checked against SQL, predictions by holdout accuracy or against batch scoring."""

import statistics
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aerolag.plans import (
    models,
    models_sql,
    requests,
    requests_sql,
    streams,
    streams_sql,
)
from aerolag.sources.inputs import read_input
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    sql_rows,
    collect_column,
)


def majority_share(labels):
    return max(Counter(labels).values()) / len(labels)


def gain_over_majority(scored_df):
    pairs = collect_sorted_rows(scored_df, "delay_class", "prediction")
    accuracy = statistics.fmean(actual == predicted for actual, predicted in pairs)
    return accuracy - majority_share([actual for actual, _ in pairs])


def assert_plausible_predictions(scored_df, prediction_col="prediction"):
    pairs = collect_sorted_rows(scored_df, "dep_delay", prediction_col)
    assert {predicted for _, predicted in pairs} <= {0, 1, 2, 3}
    assert (
        statistics.fmean(predicted == 3 for delay, predicted in pairs if delay >= 60)
        > 0.9
    )
    assert (
        statistics.fmean(predicted <= 1 for delay, predicted in pairs if delay <= -5)
        > 0.9
    )


def assert_matches_batch_predictions(scored_df, classifier):
    assert_plausible_predictions(scored_df)
    rescored_df = classifier.score_requests(
        scored_df.withColumnRenamed("prediction", "given")
    )
    assert (
        rescored_df.filter(~F.col("given").eqNullSafe(F.col("prediction"))).count() == 0
    )


def test_training_from_the_catalog(spark, data_dir):
    scored_df = models.train_delay_classifier(spark, data_dir)
    assert_matches_sql(
        scored_df.drop("prediction"), data_dir, models_sql.TRAINING_LABELS
    )
    assert gain_over_majority(scored_df) >= 0.15


@pytest.mark.parametrize(
    ("plan", "classes_sql"),
    [
        pytest.param(
            models.train_classifier_from_file,
            models_sql.FEATURE_FILE_CLASSES,
            id="feature file",
        ),
        pytest.param(
            models.train_from_raw_flights,
            models_sql.RAW_FLIGHT_CLASSES,
            id="raw flights",
        ),
    ],
)
def test_classification_reports(spark, odd_dir, plan, classes_sql):
    report_df = plan(spark, odd_dir)
    assert_matches_sql(
        report_df.select("delay_class", "actual_rows"), odd_dir, classes_sql
    )
    _, actual, predicted, correct = zip(*collect_sorted_rows(report_df))
    assert sum(actual) == sum(predicted)
    assert (sum(correct) - max(actual)) / sum(actual) >= 0.15


def test_retraining_records_one_run(spark, data_dir):
    runs_df = models.retrain_and_record_run(spark, data_dir)
    metrics_df = runs_df.drop("run_id", "training_source", "model_path", "accuracy")
    assert_matches_sql(metrics_df, data_dir, models_sql.RECORDED_RUN)
    run = runs_df.first()
    assert run.accuracy >= run.majority_share + 0.15
    assert run.run_id and run.training_source and run.model_path


def test_forest_beats_majority_baseline_on_temporal_holdout(spark, data_dir):
    scored_df = models.holdout_evaluation(spark, data_dir)
    assert_matches_sql(
        scored_df.drop("prediction"), data_dir, models_sql.HOLDOUT_LABELS
    )
    assert gain_over_majority(scored_df) >= 0.1


def test_cross_validation(spark, data_dir):
    result = models.tune_delay_classifier(spark, data_dir)
    assert_matches_sql(
        result.drop("accuracy", "chosen"), data_dir, models_sql.FOLD_SIZES
    )
    fits = result.collect()
    mean_accuracies = {
        depth: statistics.fmean(fit.accuracy for fit in fits if fit.max_depth == depth)
        for depth in (3, 5, 7)
    }
    assert [fit.max_depth for fit in fits if fit.chosen] == [
        max(mean_accuracies, key=mean_accuracies.get)
    ] * 3
    labels = [label for _, label in sql_rows(data_dir, models_sql.TRAINING_LABELS)]
    assert max(mean_accuracies.values()) >= majority_share(labels) + 0.1


def test_backtest_beats_majority_baseline_every_month(spark, data_dir):
    backtest_df = models.monthly_backtest(spark, data_dir)
    assert_matches_sql(
        backtest_df.drop("accuracy"), data_dir, models_sql.BACKTEST_MONTHS
    )
    assert all(
        month.accuracy >= month.majority_share + 0.1 for month in backtest_df.collect()
    )


def test_departure_delay_has_highest_feature_importance(spark, small_dir):
    indices, names, importances = zip(
        *collect_sorted_rows(models.feature_importances(spark, small_dir))
    )
    assert indices == tuple(range(9))
    assert names == tuple(
        "dep_delay distance day_of_month day_of_week day_of_year carrier origin dest route".split()
    )
    assert (
        sum(importances) == pytest.approx(1)
        and min(importances) >= 0
        and max(importances) == importances[0]
    )


def test_preview_contains_only_valid_training_rows(spark, small_dir):
    preview_rows = collect_sorted_rows(
        models.prediction_preview(spark, small_dir), "feature_id", "delay_class"
    )
    assert len(preview_rows) == 6 and set(preview_rows) <= set(
        sql_rows(small_dir, models_sql.TRAINING_LABELS)
    )


def test_class_probabilities(spark, data_dir):
    scored_df = models.request_class_probabilities(spark, data_dir)
    assert_matches_sql(
        scored_df.select("task_id", "dep_delay"),
        data_dir,
        models_sql.SCORABLE_TASK_DELAYS,
    )
    assert_plausible_predictions(scored_df)
    for probs, predicted in collect_sorted_rows(
        scored_df, "probabilities", "prediction"
    ):
        assert (
            len(probs) == 4
            and sum(probs) == pytest.approx(1)
            and probs.index(max(probs)) == predicted
        )


def test_daily_scoring(spark, data_dir, classifier):
    scored_df = requests.score_daily_requests(spark, data_dir)
    assert_matches_sql(
        scored_df.drop("prediction"), data_dir, requests_sql.EXAMPLE_DAY_SCORABLE_TASKS
    )
    assert_matches_batch_predictions(scored_df, classifier)


def test_backfill(spark, data_dir, classifier):
    scored_df = requests.backfill_daily_scoring(spark, data_dir)
    assert_matches_sql(
        scored_df.drop("prediction"), data_dir, requests_sql.BACKFILLED_TASKS
    )
    airports_df = read_input(spark, data_dir, "prediction_tasks").select(
        "task_id", "origin", "dest"
    )
    assert_matches_batch_predictions(scored_df.join(airports_df, "task_id"), classifier)


def test_streaming_predictions_match_batch(spark, data_dir, classifier):
    responses_df = streams.stream_score_requests(spark, data_dir)
    assert_matches_sql(
        responses_df.drop("prediction"), data_dir, streams_sql.ANSWERED_REQUESTS
    )
    assert_matches_batch_predictions(responses_df, classifier)


def test_every_form_has_an_outcome(spark, data_dir):
    outcomes_df = streams.stream_forms_to_responses(spark, data_dir)
    assert_matches_sql(
        outcomes_df.drop("uuid", "prediction"), data_dir, streams_sql.FORM_OUTCOMES
    )
    scored_df = outcomes_df.filter("status = 'OK'")
    assert_plausible_predictions(scored_df)
    assert (
        len({uuid.UUID(text) for text in collect_column(scored_df, "uuid")})
        == scored_df.count()
    )
    assert set(
        collect_sorted_rows(outcomes_df.filter("status <> 'OK'"), "uuid", "prediction")
    ) == {(None, None)}


def test_console_monitor_prints_scored_request_count(spark, small_dir, capsys):
    scored_count = sum(
        collect_column(
            streams.stream_console_monitor(spark, small_dir), "request_count"
        )
    )
    rejected_count = len(sql_rows(small_dir, streams_sql.REJECTED_MESSAGES))
    assert (
        scored_count
        == read_input(spark, small_dir, "request_messages").count() - rejected_count
    )
    assert f"Batch 0: {scored_count} scored requests" in capsys.readouterr().out


def test_rescoring(spark, data_dir):
    rescored_df = models.rescore_served_requests(spark, data_dir)
    assert_matches_sql(
        rescored_df.drop("new_prediction", "changed"),
        data_dir,
        models_sql.RESCORED_RESPONSES,
    )
    assert_plausible_predictions(rescored_df, "new_prediction")
    assert all(
        row.changed == (row.served_prediction != row.new_prediction)
        for row in rescored_df.collect()
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_regressor_is_unbiased_and_beats_mean_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    predictions_df = models.train_delay_regressor(spark, data_dir)
    assert_matches_sql(
        predictions_df.drop("predicted_delay"), data_dir, models_sql.REGRESSION_LABELS
    )
    pairs = collect_sorted_rows(predictions_df, "arr_delay", "predicted_delay")
    errors = [predicted - actual for actual, predicted in pairs]
    assert abs(statistics.fmean(errors)) < 1
    assert statistics.fmean(e**2 for e in errors) <= 0.995 * statistics.pvariance(
        actual for actual, _ in pairs
    )


def test_predicted_delays_depend_only_on_route_flight_number_and_date(spark, data_dir):
    predictions_df = requests.regress_request_delays(spark, data_dir)
    assert_matches_sql(
        predictions_df.drop("predicted_delay"),
        data_dir,
        requests_sql.ACCEPTED_FORM_DISTANCES,
    )
    joined_df = predictions_df.join(
        read_input(spark, data_dir, "request_forms"), "form_id"
    )
    distinct_rows = set(
        collect_sorted_rows(
            joined_df, "origin", "dest", "flight_num", "flight_date", "predicted_delay"
        )
    )
    assert len(distinct_rows) == len({row[:4] for row in distinct_rows})
    predicted_delays = collect_column(predictions_df, "predicted_delay")
    mean_delay = statistics.fmean(
        delay for _, delay in sql_rows(data_dir, models_sql.REGRESSION_LABELS)
    )
    assert (
        len(set(predicted_delays)) > 1
        and abs(statistics.median(predicted_delays) - mean_delay) < 15
    )
