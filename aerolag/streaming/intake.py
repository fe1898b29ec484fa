"""Streaming jobs for request ingestion: form enrichment, message validation and archiving."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag import layouts
from aerolag.functions.values import first_failure_reason
from aerolag.jobs.distances import DistanceCache
from aerolag.operators import requests
from aerolag.operators.messages import REJECTED_MESSAGE_SCHEMA, validate_messages
from aerolag.sources.jsonl import DailyJsonlStore
from aerolag.streaming.job import StreamJob
from aerolag.workspace import Workspace


class FormEnricher(StreamJob):
    """Casts and enriches forms. A refreshed distance table takes effect in the next batch, without a restart."""

    name = "enrich"
    inputs = ("request_forms",)

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.enriched = self.append_log(
            "enriched", f"form_id bigint, {layouts.REQUEST.schema}, route string"
        )
        self.rejects = self.append_log("rejects", requests.REJECTED_FORM_SCHEMA)
        self._distances = DistanceCache(workspace)

    def transform(self, forms_df: DataFrame) -> DataFrame:
        return requests.cast_request_fields(forms_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = requests.enrich_requests(
            batch_df, *self._distances.get(), monday=1
        )
        self.enriched.append(requests.filter_accepted(enriched_df), batch_id)
        self.rejects.append(requests.get_rejected_forms(enriched_df), batch_id)


class MessageScreen(StreamJob):
    """Splits request messages into those that are valid for scoring and rejects with a failure reason."""

    name = "screen"
    inputs = ("request_messages",)

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.passed = self.append_log(
            "passed", "msg_id bigint, broker_ts timestamp, payload string"
        )
        self.rejects = self.append_log("rejects", REJECTED_MESSAGE_SCHEMA)

    def transform(self, messages_df: DataFrame) -> DataFrame:
        return validate_messages(messages_df).select(
            "msg_id", "broker_ts", "payload", "reason"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.passed.append(requests.filter_accepted(batch_df), batch_id)
        self.rejects.append(requests.filter_rejected(batch_df), batch_id)


class RequestArchiver(StreamJob):
    """Archives request messages partitioned by request date, however late they arrive.

    The archive has the same layout as daily requests, so it can be used as the source for ``score_days``.
    """

    name = "archive"
    inputs = ("request_messages",)

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.archive = DailyJsonlStore(
            workspace.spark, self.path("days"), layouts.ARCHIVED_REQUEST
        )
        self.rejects = self.append_log("rejects", REJECTED_MESSAGE_SCHEMA)

    def transform(self, messages_df: DataFrame) -> DataFrame:
        failure_conditions = {
            "malformed": ~F.col("well_formed"),
            "bad_timestamp": F.col("requested_at").isNull(),
        }
        return layouts.REQUEST.decode(messages_df, "payload").withColumns(
            {
                "reason": first_failure_reason(failure_conditions),
                "payload": F.col("payload").cast("string"),
            }
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        accepted_df = requests.to_queue_rows(
            requests.filter_accepted(batch_df), "message", "msg_id", "payload"
        )
        self.archive.append_batch(accepted_df, batch_id)
        self.rejects.append(requests.filter_rejected(batch_df), batch_id)
