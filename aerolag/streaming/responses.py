"""Streaming jobs that consume the response topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag import layouts
from aerolag.functions.times import utc_date
from aerolag.operators import messages
from aerolag.operators.keys import latest_per_key
from aerolag.session import cached, materialize
from aerolag.sources.tables import create_literal_df
from aerolag.streaming.job import StreamJob
from aerolag.workspace import Workspace


class LatestResponses(StreamJob):
    """Stores the latest message per request id, for clients that poll by id. Ids never expire."""

    name = "latest-responses"
    inputs = ("response_messages",)

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        schema = "uuid string, msg_id bigint, prediction double, payload string"
        self.table = self.table_by_id("table", schema, version="msg_id")

    def transform(self, response_messages: DataFrame) -> DataFrame:
        responses = messages.decode_responses_with_id(
            response_messages, layouts.RESPONSE_MESSAGE.only("prediction")
        )
        return responses.select(
            "uuid", "msg_id", "prediction", F.col("payload").cast("string")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)

    def poll(self, request_ids: str | DataFrame) -> DataFrame:
        """Look up the currently stored response for one id, or for each distinct ``uuid`` in a DataFrame.

        ``status`` is ``OK``, with the prediction and the full ``response``, or ``WAIT`` if no response is stored.
        """
        if isinstance(request_ids, str):
            lookup_keys = create_literal_df(
                self.workspace.spark, [(request_ids,)], "uuid string"
            )
            responses = self.table.fetch(uuid=request_ids)
        else:
            lookup_keys = materialize(request_ids.select("uuid").distinct())
            responses = self.table.fetch_all(lookup_keys)
        status = (
            F.when(F.col("msg_id").isNull(), "WAIT").otherwise("OK").alias("status")
        )
        joined = lookup_keys.join(responses, "uuid", "left")
        return joined.select(
            "uuid", status, "prediction", F.col("payload").alias("response")
        )


class ResponseTableBuilder(StreamJob):
    """Rebuilds the keyed response table from the response topic."""

    name = "response-table"
    inputs = ("response_messages",)

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.table = self.table_by_id(
            "table", messages.RESPONSE_TABLE_SCHEMA, version="position"
        )

    def transform(self, response_messages: DataFrame) -> DataFrame:
        responses = messages.decode_responses_with_id(
            response_messages, messages.RESPONSE_ROW_LAYOUT
        )
        return messages.to_response_rows(responses, "msg_id")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)


class PredictionMix(StreamJob):
    """Counts request ids per day and predicted class, using the latest response for each id.

    A replay can move an id to another group, and a streaming aggregation cannot retract the earlier count. A table
    keyed by id therefore tracks each id's group, and each batch increments the new groups and decrements the old
    ones. Ids never expire, but they are held in storage only, not in memory.
    """

    name = "prediction-mix"
    inputs = ("response_messages",)

    _CELL_SCHEMA = "request_day date, prediction double"
    _CELL = ("request_day", "prediction")

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self._cells = self.totals_table(
            "counts", f"{self._CELL_SCHEMA}, response_count bigint", self._CELL
        )
        self._ids = self.table_by_id(
            "ids", f"uuid string, msg_id bigint, {self._CELL_SCHEMA}", version="msg_id"
        )

    def transform(self, response_messages: DataFrame) -> DataFrame:
        layout = layouts.RESPONSE_MESSAGE.only("requested_at", "prediction")
        responses = messages.decode_responses_with_id(response_messages, layout)
        return responses.select(
            "uuid",
            "msg_id",
            utc_date(F.col("requested_at")).alias("request_day"),
            "prediction",
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        previous = self._ids.fetch_all(batch).select(
            "uuid", F.struct("msg_id", *self._CELL).alias("old")
        )
        latest = latest_per_key(batch, ["uuid"], "msg_id").join(
            previous, "uuid", "left"
        )
        with cached(
            latest.filter(
                F.col("old").isNull() | (F.col("msg_id") > F.col("old.msg_id"))
            )
        ) as updates:
            increments = updates.select(*self._CELL, F.lit(1).alias("response_count"))
            decrements = updates.filter(F.col("old").isNotNull()).select(
                *(f"old.{key}" for key in self._CELL), F.lit(-1)
            )
            grouped = (
                self._cells.read()
                .unionByName(increments.union(decrements))
                .groupBy(*self._CELL)
            )
            # Write the counts first: until they are stored, a retried batch must still see each id's previous group.
            self._cells.upsert(
                grouped.agg(F.sum("response_count").alias("response_count")), batch_id
            )
            self._ids.upsert(updates, batch_id)

    def counts(self) -> DataFrame:
        return self._cells.read().filter(F.col("response_count") > 0)
