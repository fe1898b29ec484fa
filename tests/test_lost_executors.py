"""Tests for recovery from executor loss, simulated by discarding all shuffle outputs and cached blocks."""

import pytest

from aerolag.models.classifier import DelayClassifier, TrainingSet
from aerolag.models.inputs import filter_valid_training_rows
from aerolag.plans import features, requests, site
from aerolag.sources.inputs import read_input
from tests.support import collect_sorted_rows


def simulate_executor_loss(spark):
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "plan",
    [
        site.route_day_listings,
        features.extract_features_sampled,
        requests.publish_realtime_requests,
    ],
)
def test_positions_samples_and_ids_are_stable_after_executor_loss(
    spark, odd_dir, as_if_huge, plan
):
    result = plan(spark, odd_dir)
    before = collect_sorted_rows(result)
    simulate_executor_loss(spark)
    assert collect_sorted_rows(result) == before


def test_training_recovers_from_checkpoint_after_executor_loss(
    spark, data_dir, classifier
):
    training_set = TrainingSet.encode(
        filter_valid_training_rows(read_input(spark, data_dir, "training_features"))
    )
    simulate_executor_loss(spark)
    assert DelayClassifier.fit(training_set).importances() == classifier.importances()
