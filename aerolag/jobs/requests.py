"""Ingest submitted forms for real-time scoring, daily batch scoring or delay regression."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag import layouts
from aerolag.models.store import get_regressor_store
from aerolag.operators import requests
from aerolag.operators.messages import encode_messages
from aerolag.sources.tables import AppendLog, Collection
from aerolag.sources.topics import FolderTopic, Topic
from aerolag.workspace import Workspace

RECORDED_REQUEST_SCHEMA = f"form_id bigint, {layouts.REQUEST_MESSAGE.schema}"


def request_topic(workspace: Workspace) -> FolderTopic:
    return FolderTopic(workspace.spark, workspace.path("topics", "requests"))


def published_requests(workspace: Workspace) -> AppendLog:
    return AppendLog(
        workspace.spark,
        workspace.path("requests", "published"),
        RECORDED_REQUEST_SCHEMA,
    )


def request_queue(workspace: Workspace) -> Collection:
    """Return the table of requests queued for daily scoring."""
    return Collection(
        workspace.spark,
        workspace.path("requests", "queue"),
        layouts.QUEUED_REQUEST.schema,
    )


def form_quarantine(workspace: Workspace) -> AppendLog:
    return AppendLog(
        workspace.spark,
        workspace.path("quarantine", "forms"),
        requests.REJECTED_FORM_SCHEMA,
    )


def publish_forms(
    workspace: Workspace,
    forms: DataFrame,
    distances: DataFrame,
    topic: Topic | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish a request message per accepted form, and return the requests with their ``payload``.

    Requests are written to a log and published from it, so IDs and timestamps are assigned only once.
    In strict mode, an unknown route fails the job before anything is written.
    """
    prepared = requests.prepare_requests(forms, distances)
    if strict and (form := prepared.filter(F.col("reason") == "unknown_route").first()):
        raise ValueError(
            f"Form {form.form_id} asks for the unknown route {form.origin!r} to {form.dest!r}"
        )
    request_log = published_requests(workspace)
    logged = request_log.read(
        [
            request_log.append(
                requests.with_request_id(_filter_and_quarantine(workspace, prepared))
            )
        ]
    )
    (topic or request_topic(workspace)).publish(
        encode_messages(logged, layouts.REQUEST_MESSAGE, "form_id")
    )
    return logged.withColumn("payload", layouts.REQUEST_MESSAGE.encode())


def enqueue_forms(workspace: Workspace, forms: DataFrame, distances: DataFrame) -> None:
    """Append every accepted form to the queue without deduplicating submissions."""
    enriched = _filter_and_quarantine(
        workspace, requests.prepare_requests(forms, distances)
    )
    request_queue(workspace).append(requests.to_queue_rows(enriched, "form", "form_id"))


def enqueue_tasks(workspace: Workspace, tasks: DataFrame) -> None:
    """Append already enriched requests to the queue unchanged."""
    request_queue(workspace).append(requests.to_queue_rows(tasks, "task", "task_id"))


def quarantine_invalid_forms(
    workspace: Workspace, forms: DataFrame, distances: DataFrame
) -> DataFrame:
    """Quarantine forms that fail classifier input validation and return them with their rejection reasons."""
    prepared = requests.prepare_requests(
        forms, distances, checks=requests.classifier_checks()
    )
    quarantine = form_quarantine(workspace)
    return quarantine.read([quarantine.append(requests.get_rejected_forms(prepared))])


def predict_delays(
    workspace: Workspace, forms: DataFrame, distances: DataFrame
) -> DataFrame:
    """Score accepted forms with the saved regressor, adding ``predicted_delay`` in minutes."""
    regressor = get_regressor_store(workspace).load().model
    return regressor.predict_requests(
        _filter_and_quarantine(workspace, requests.prepare_requests(forms, distances))
    )


def _filter_and_quarantine(workspace: Workspace, prepared: DataFrame) -> DataFrame:
    """Quarantine the rejected forms and return the accepted ones."""
    form_quarantine(workspace).append(requests.get_rejected_forms(prepared))
    return requests.filter_accepted(prepared)
