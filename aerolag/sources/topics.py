"""Message topics backed by Kafka or by files.

Both implementations provide ``msg_id`` (the log position), ``broker_ts``, ``msg_key`` and ``payload``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.sources.tables import AppendLog

MESSAGE_SCHEMA = "msg_id bigint, broker_ts timestamp, msg_key binary, payload binary"

_MAX_PARTITIONS = 1_000_000


class Topic(Protocol):
    def subscribe(self) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""

    def publish(self, messages_df: DataFrame, batch_id: int | None = None) -> None:
        """Publish rows with ``msg_id``, ``msg_key`` and ``payload`` columns."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Requires a file system with atomic directory renames.

    Batches become visible to subscribers atomically, and publishing is idempotent per batch ID.
    """

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self) -> DataFrame:
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).options(**self.options)
        return reader.parquet(f"{self.path}/[0-9]*")

    def publish(self, messages_df: DataFrame, batch_id: int | None = None) -> None:
        timestamped_df = messages_df.select(
            "msg_id", F.current_timestamp().alias("broker_ts"), "msg_key", "payload"
        )
        self._log().batches.commit(timestamped_df.write.parquet, batch_id, at_once=True)

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self._log().read()

    def _log(self) -> AppendLog:
        return AppendLog(self.spark, self.path, MESSAGE_SCHEMA)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires Spark's Kafka connector.

    Messages are keyed by request ID, so those with the same ID share a partition and are ordered by offset.
    A new subscriber starts at the earliest offset and processes the backlog in micro-batches of bounded size.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    max_batch_messages: int = 10_000_000

    def subscribe(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def read_options(self) -> dict[str, str]:
        defaults = {
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.max_batch_messages),
        }
        return {**defaults, **self._options(), "subscribe": self.name}

    def publish(self, messages_df: DataFrame, batch_id: int | None = None) -> None:
        to_kafka_records(messages_df).write.format("kafka").options(
            **self._options(), topic=self.name
        ).save()

    def _options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages whose ``msg_id`` is unique in the topic and increases within a partition."""
    msg_id = (F.col("offset") * _MAX_PARTITIONS + F.col("partition")).alias("msg_id")
    column_mapping = {"timestamp": "broker_ts", "key": "msg_key", "value": "payload"}
    return records_df.select(msg_id, *column_mapping).withColumnsRenamed(column_mapping)


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    return messages_df.select(
        F.col("msg_key").alias("key"), F.col("payload").alias("value")
    )
