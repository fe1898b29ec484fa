"""Streaming jobs that score requests with a classifier loaded once at initialization."""

from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag import layouts
from aerolag.functions.flights import delay_label
from aerolag.jobs.distances import DistanceCache
from aerolag.jobs.requests import RECORDED_REQUEST_SCHEMA
from aerolag.models.shipped import load_exported_model
from aerolag.models.store import get_classifier_store
from aerolag.operators import messages, requests
from aerolag.operators.keys import latest_per_key
from aerolag.sources.tables import AppendLog, Collection
from aerolag.sources.topics import FolderTopic, Topic
from aerolag.streaming.job import StreamJob
from aerolag.workspace import Workspace

_DISPLAY_COLUMNS = (
    "uuid",
    "requested_at",
    "carrier",
    "route",
    "flight_date",
    "dep_delay",
    "prediction",
)


def print_batch(scored: DataFrame, batch_id: int, num_rows: int = 20) -> None:
    """Show an operator the size of a batch of scored requests and its first rows."""
    print(f"Batch {batch_id}: {scored.count()} scored requests")
    scored.select(
        *_DISPLAY_COLUMNS, delay_label(F.col("prediction")).alias("delay_label")
    ).show(num_rows, truncate=False)


class Responder(StreamJob):
    """Base class for jobs that score requests and write the responses to three sinks.

    ``results`` logs every response with its model version, ``responses`` is the topic that responses are
    published to, and ``table`` holds the latest response per request id. The table's rows can also be written,
    with at-least-once delivery, to a ``mirror`` database table whose primary key is ``uuid``.

    Scoring uses the exported model at the ``stages`` path if given, otherwise the workspace's current classifier.
    To swap models, publish or deploy a new one and restart the job, which resumes from its checkpoint.
    """

    position: ClassVar[str]
    reject_schema: ClassVar[str]

    def __init__(
        self,
        workspace: Workspace,
        responses: Topic | None = None,
        echo: bool = False,
        mirror: Collection | None = None,
        stages: str | None = None,
    ) -> None:
        super().__init__(workspace)
        self.classifier = (
            load_exported_model(workspace.spark, stages)
            if stages
            else get_classifier_store(workspace).load()
        )
        result_schema = f"{self.position} bigint, model_version int, {layouts.RESPONSE_MESSAGE.schema}"
        self.results = self.append_log("results", result_schema)
        self.responses = responses or FolderTopic(
            workspace.spark, self.path("responses")
        )
        self.table = self.table_by_id(
            "table", messages.RESPONSE_TABLE_SCHEMA, version="position"
        )
        self.rejects = self.append_log("rejects", self.reject_schema)
        self.echo = echo
        self.mirror = mirror

    def respond(self, valid_requests: DataFrame, batch_id: int) -> None:
        scored = self.classifier.model.score_requests(valid_requests)
        self.results.append(
            scored.withColumn("model_version", F.lit(self.classifier.version)), batch_id
        )
        # Read back the stored results so the sinks stay consistent if an interrupted batch is retried with a new model.
        stored_results = self.results.read([batch_id])
        self.responses.publish(
            messages.encode_messages(
                stored_results, layouts.RESPONSE_MESSAGE, self.position
            ),
            batch_id,
        )
        response_rows = messages.to_response_rows(stored_results, self.position)
        self.table.upsert(response_rows, batch_id)
        if self.mirror:
            self.mirror.append(latest_per_key(response_rows, ["uuid"], "position"))
        if self.echo:
            print_batch(stored_results, batch_id)


class RequestScorer(Responder):
    """Scores messages from the request topic and routes invalid ones to the ``rejects`` log."""

    name = "score"
    inputs = ("request_messages",)
    position = "msg_id"
    reject_schema = messages.REJECTED_MESSAGE_SCHEMA

    def transform(self, request_messages: DataFrame) -> DataFrame:
        return messages.validate_messages(request_messages)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.rejects.append(requests.filter_rejected(batch), batch_id)
        self.respond(requests.filter_accepted(batch), batch_id)


class FormScorer(Responder):
    """Runs the end-to-end real-time pipeline as one stream, from submitted form to stored prediction.

    Every form is first logged with its request id or rejection reason. All other outputs are derived from that
    log, so they stay consistent even if the distance table changes across a restart.
    """

    name = "answer"
    inputs = ("request_forms",)
    position = "form_id"
    reject_schema = requests.REJECTED_FORM_SCHEMA

    @property
    def record(self) -> AppendLog:
        raw_input_schema = (
            "submitted_at timestamp, typed_dep_delay string, typed_flight_date string"
        )
        return self.append_log(
            "requests", f"{RECORDED_REQUEST_SCHEMA}, {raw_input_schema}, reason string"
        )

    @cached_property
    def _distances(self) -> DistanceCache:
        return DistanceCache(self.workspace)

    def transform(self, forms: DataFrame) -> DataFrame:
        return requests.with_request_id(requests.cast_request_fields(forms))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        enriched = requests.enrich_requests(
            batch, *self._distances.get(), checks=requests.scoring_checks()
        )
        self.record.append(enriched, batch_id)
        recorded = self.record.read([batch_id])
        self.rejects.append(requests.get_rejected_forms(recorded), batch_id)
        self.respond(requests.filter_accepted(recorded), batch_id)

    def outcomes(self) -> DataFrame:
        """Return one row per form: ``OK`` with its request id and prediction, or its rejection reason."""
        shared_columns = ["dep_delay", "distance"]
        scored = self.results.read().select(
            "form_id",
            F.lit("OK").alias("status"),
            *shared_columns,
            "uuid",
            "prediction",
        )
        rejected = requests.filter_rejected(self.record.read()).select(
            "form_id", F.col("reason").alias("status"), *shared_columns
        )
        return scored.unionByName(rejected, allowMissingColumns=True)


class ConsoleMonitor(StreamJob):
    """Prints each batch of scored requests without answering any, and keeps a ``tally`` of what it saw."""

    name = "monitor"
    inputs = ("request_messages",)

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.classifier = get_classifier_store(workspace).load()
        self.tally = self.append_log(
            "tally", "batch_id bigint, prediction double, request_count bigint"
        )

    def transform(self, request_messages: DataFrame) -> DataFrame:
        valid_requests = requests.filter_accepted(
            messages.validate_messages(request_messages)
        )
        return self.classifier.model.score_requests(valid_requests).select(
            *_DISPLAY_COLUMNS
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        print_batch(batch, batch_id)
        counts = batch.groupBy("prediction").agg(F.count("*").alias("request_count"))
        self.tally.append(
            counts.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id
        )
