import shutil

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aerolag.jobs import deployment
from aerolag.models.shipped import load_exported_model, export_model
from aerolag.plans import shipped, shipped_sql
from aerolag.sources import files
from aerolag.sources.inputs import read_input
from tests.support import (
    assert_matches_sql,
    make_queued_requests,
    collect_sorted_rows,
    table,
    collect_column,
)

NODE_SCHEMA = (
    "tree_no int, node_no int, left_child int, right_child int, slot int, threshold double, "
    "left_categories array<int>, class_counts array<double>"
)


@pytest.fixture
def stump(spark, small_dir, tmp_path):
    """Write a synthetic decision stump: dep_delay <= 5 minutes ties classes 1 and 2; longer delays predict class 0."""
    nodes = [
        (0, 0, 1, 2, 0, 5.0, [], [9.0, 3.0, 3.0, 0.0]),
        (0, 1, -1, -1, -1, 0.0, [], [0.0, 3.0, 3.0, 0.0]),
        (0, 2, -1, -1, -1, 0.0, [], [9.0, 0.0, 0.0, 0.0]),
    ]
    table(spark, NODE_SCHEMA, nodes).write.parquet(
        str(tmp_path / "stump" / "model_nodes.parquet")
    )
    shutil.copy(f"{small_dir}/model_stages.parquet", tmp_path / "stump")
    return str(tmp_path / "stump")


def test_thresholds_are_inclusive_and_ties_resolve_to_lower_class(
    spark, workspace, stump
):
    requests_df = make_queued_requests(
        spark,
        [
            {"dep_delay": 5.0},
            {"dep_delay": 5.5, "carrier": "unseen"},
            {"dep_delay": None},
        ],
    )
    assert collect_sorted_rows(
        deployment.score_queued_requests(workspace, requests_df, stump),
        "source_id",
        "prediction",
    ) == [(1, 1.0), (2, 0.0)]
    assert collect_sorted_rows(
        deployment.request_quarantine(workspace).read(), "source_id", "reason"
    ) == [(3, "missing_input")]
    with pytest.raises(PySparkException, match="Unseen"):
        deployment.score_queued_requests(
            workspace, requests_df, stump, strict=True
        ).collect()


def test_interrupted_deployment_leaves_previous_model_intact(
    spark, workspace, stump, classifier, tmp_path, monkeypatch
):
    def copy_then_fail(*args):
        original_copy_into(*args)
        raise OSError("stopped")

    original_copy_into = files.copy_into
    model_path = deployment.deployment_path(workspace)
    deployment.deploy(workspace, stump)
    export_model(classifier, str(tmp_path / "new"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "copy_into", copy_then_fail)
        deployment.deploy(workspace, str(tmp_path / "new"))

    long_delay_df = make_queued_requests(spark, [{"dep_delay": 200.0}])
    assert collect_column(
        load_exported_model(spark, model_path).model.score_requests(long_delay_df),
        "prediction",
    ) == [0.0]
    assert deployment.deploy(workspace, str(tmp_path / "new")) == 2
    assert collect_column(
        load_exported_model(spark, model_path).model.score_requests(long_delay_df),
        "prediction",
    ) == [3.0]


def test_challenger_is_deployed_only_if_strictly_better(
    spark, workspace, small_dir, stump
):
    deployment.deploy(workspace, stump)
    input_dfs = read_input(spark, small_dir, "training_features"), read_input(
        spark, small_dir, "flights"
    )
    for expected in ([False, True], [True, False]):
        assert [
            candidate.deployed
            for candidate in deployment.run_champion_challenger(workspace, *input_dfs)
        ] == expected
        assert (
            load_exported_model(spark, deployment.deployment_path(workspace)).version
            == 2
        )


def test_both_models_are_evaluated_on_all_flown_legs(spark, data_dir):
    report_df = shipped.ship_retrained_model(spark, data_dir)
    champion_metrics_df = report_df.filter(F.col("model_name") == "shipped").drop(
        "model_name", "deployed"
    )
    assert_matches_sql(
        champion_metrics_df, data_dir, shipped_sql.EXPORTED_MODEL_METRICS
    )
    champion, challenger = report_df.collect()
    assert (
        challenger.correct_count
        >= challenger.majority_count + challenger.flight_count / 10
    )
    assert (
        challenger.deployed
        == (challenger.correct_count > champion.correct_count)
        != champion.deployed
    )
