"""Scoring, deployment and champion/challenger evaluation of exported models."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from aerolag import layouts
from aerolag.models.classifier import DelayClassifier, ForestSettings, TrainingSet
from aerolag.models.evaluation import Confusion, filter_completed_legs
from aerolag.models.inputs import filter_valid_training_rows, with_delay_class
from aerolag.models.shipped import copy_stages, load_exported_model, export_model
from aerolag.operators.requests import (
    filter_accepted,
    validate_requests,
    filter_rejected,
)
from aerolag.sources.files import FolderSeries
from aerolag.sources.tables import AppendLog
from aerolag.workspace import Workspace

log = logging.getLogger(__name__)


class ModelCandidate(NamedTuple):
    """A model's name, its confusion matrix on completed legs, and whether it is now the deployed model."""

    name: str
    confusion: Confusion
    deployed: bool


def deployment_path(workspace: Workspace) -> str:
    """Return the path from which scorers load the most recently deployed model."""
    return workspace.path("models", "deployed")


def request_quarantine(workspace: Workspace) -> AppendLog:
    return AppendLog(
        workspace.spark,
        workspace.path("quarantine", "requests"),
        layouts.UNSCORABLE_REQUEST.schema,
    )


def score_queued_requests(
    workspace: Workspace, queue_df: DataFrame, model_path: str, strict: bool = False
) -> DataFrame:
    """Score queued requests with the model at ``model_path``, quarantining incomplete ones with a reason.

    In strict mode, a carrier, airport or route not seen during training fails the job.
    """
    model = load_exported_model(workspace.spark, model_path, strict).model
    validated_df = validate_requests(queue_df)
    request_quarantine(workspace).append(filter_rejected(validated_df))
    return model.score_requests(filter_accepted(validated_df))


def deploy(workspace: Workspace, model_path: str) -> int:
    """Verify that the model at ``model_path`` loads, deploy a copy of it, and return the new version.

    Versions are committed atomically, so a scorer never loads a mix of old and new stages.
    """
    spark = workspace.spark
    source_path = load_exported_model(spark, model_path).path
    deployment_dir = FolderSeries(spark, deployment_path(workspace))
    return deployment_dir.commit(
        lambda version_path: copy_stages(spark, source_path, version_path), at_once=True
    )


def run_champion_challenger(
    workspace: Workspace,
    features_df: DataFrame,
    flights_df: DataFrame,
    settings: ForestSettings = ForestSettings(),
) -> list[ModelCandidate]:
    """Train a challenger model and deploy it if it outperforms the deployed champion.

    Both models are evaluated as loaded from their exported stages. The challenger must classify more completed
    legs correctly; a tie keeps the champion.
    """
    spark = workspace.spark
    champion = load_exported_model(spark, deployment_path(workspace))
    model = DelayClassifier.fit(
        TrainingSet.encode(filter_valid_training_rows(features_df)), settings
    )
    candidates_dir = FolderSeries(spark, workspace.path("models", "candidates"))
    candidates_dir.commit(
        lambda version_path: export_model(model, version_path), at_once=True
    )
    challenger = load_exported_model(spark, candidates_dir.root)

    legs_df = with_delay_class(filter_completed_legs(flights_df))
    champion_metrics, challenger_metrics = (
        Confusion.of(candidate.model.score_requests(legs_df))
        for candidate in (champion, challenger)
    )
    log.info(
        "Accuracy on flown legs is %s as deployed and %s after retraining",
        champion_metrics.accuracy,
        challenger_metrics.accuracy,
    )
    should_promote = challenger_metrics.correct_rows > champion_metrics.correct_rows
    if should_promote:
        deploy(workspace, challenger.path)
    return [
        ModelCandidate("shipped", champion_metrics, not should_promote),
        ModelCandidate("retrained", challenger_metrics, should_promote),
    ]
