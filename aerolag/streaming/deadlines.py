"""Monitor the request and response topics for requests that miss their response deadline."""

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY, SECONDS_PER_HOUR
from aerolag.operators.messages import decode_requests_with_id, decode_responses_with_id
from aerolag.operators.service_health import DEADLINE_SECONDS, with_on_time_flag
from aerolag.sources import files
from aerolag.streaming.job import StreamJob
from aerolag.workspace import Workspace

_REQUEST_COLUMNS = ["msg_id", "uuid", "sent_at"]
_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND
_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND
# A batch covering more hours of a day than this, such as a backlog, gets a single index entry for that day.
_MAX_PRUNED_HOURS = 3


class _Span(NamedTuple):
    """An inclusive time range in epoch microseconds."""

    first: int
    last: int

    def widened(self, margin: int) -> "_Span":
        return _Span(self.first - margin, self.last + margin)

    def overlaps(self, other: "_Span") -> bool:
        return self.first <= other.last and other.first <= self.last

    def holds(self, column: str) -> Column:
        return F.col(column).between(
            F.timestamp_micros(F.lit(self.first)), F.timestamp_micros(F.lit(self.last))
        )

    def periods(self, period_micros: int) -> range:
        return range(self.first // period_micros, self.last // period_micros + 1)

    def folder(self) -> str:
        """Return the index directory for this span, which must fall within a single day."""
        hours = self.periods(_HOUR)
        return f"{self.first // _DAY}/{hours[0] if len(hours) == 1 else 'all'}"

    def folders_to_search(self) -> list[str]:
        """Return glob patterns for the index directories that may contain overlapping spans."""
        hours = self.periods(_HOUR)
        subdirs = [*hours, "all"] if len(hours) <= _MAX_PRUNED_HOURS else ["*"]
        return [f"{day}/{subdir}" for day in self.periods(_DAY) for subdir in subdirs]


class DeadlineWatch(StreamJob):
    """Flags each request message that has no response within the deadline.

    A watermarked join would drop rows from a lagging topic and never evaluate the final requests.
    Instead, a request is flagged as soon as it is seen without an on-time response, and the flag is retracted
    if one arrives later. Each batch lists and reads only the earlier batches that are close to it in time.
    """

    name = "deadlines"
    inputs = ("request_messages", "response_messages")

    def __init__(self, workspace: Workspace, seconds: int = DEADLINE_SECONDS) -> None:
        super().__init__(workspace)
        self.seconds = seconds
        self._answers = self.append_log("answers", "uuid string, answered_at timestamp")
        self._flags = self.append_log(
            "flags", "msg_id bigint, uuid string, sent_at timestamp, on_time boolean"
        )

    def transform(self, requests_df: DataFrame, responses_df: DataFrame) -> DataFrame:
        sent_df = decode_requests_with_id(requests_df).select(
            "msg_id", "uuid", F.col("broker_ts").alias("sent_at")
        )
        answered_df = decode_responses_with_id(responses_df).select(
            "uuid", F.col("broker_ts").alias("answered_at")
        )
        return sent_df.unionByName(answered_df, allowMissingColumns=True)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        windows = [
            span.widened(self.seconds * MICROS_PER_SECOND)
            for span in self._record_spans(batch_df, batch_id)
        ]
        prior_batch_ids = [
            other_id
            for other_id in self._batches_within(windows)
            if other_id < batch_id
        ]
        span = _Span(windows[0].first, windows[-1].last)
        self._answers.append(batch_df.dropna(subset="answered_at"), batch_id)
        responses_df = self._answers.read([*prior_batch_ids, batch_id]).filter(
            span.holds("answered_at")
        )

        flagged_df = (
            self._flagged(prior_batch_ids)
            .filter(span.holds("sent_at"))
            .withColumn("flagged", F.lit(True))
        )
        new_requests_df = batch_df.dropna(subset="sent_at").select(
            *_REQUEST_COLUMNS, F.lit(False).alias("flagged")
        )
        status_df = with_on_time_flag(
            flagged_df.unionByName(new_requests_df), responses_df, self.seconds
        )
        # Store only status changes: new requests that are late, and flagged ones that proved to be on time.
        self._flags.append(
            status_df.filter(F.col("on_time") == F.col("flagged")), batch_id
        )

    def overdue(self, as_of: Column | None = None) -> DataFrame:
        """Return the flagged requests. On a live stream, pass ``as_of`` to exclude those not yet past the deadline."""
        flagged_df = self._flagged(self._flags.batches.numbers())
        if as_of is None:
            return flagged_df
        return flagged_df.filter(
            F.unix_micros("sent_at") + self.seconds * MICROS_PER_SECOND
            < F.unix_micros(as_of)
        )

    def _flagged(self, batch_ids: Sequence[int]) -> DataFrame:
        flags_df = (
            self._flags.read(batch_ids)
            .groupBy(_REQUEST_COLUMNS)
            .agg(F.bool_or("on_time").alias("withdrawn"))
        )
        return flags_df.filter(~F.col("withdrawn")).select(_REQUEST_COLUMNS)

    def _record_spans(self, batch_df: DataFrame, batch_id: int) -> list[_Span]:
        """Index the batch's arrival time ranges in the names of empty marker files, grouped by day and hour."""
        ts = F.unix_micros(F.coalesce("sent_at", "answered_at"))
        bounds = (
            batch_df.groupBy(ts - F.pmod(ts, F.lit(_HOUR)))
            .agg(F.min(ts), F.max(ts))
            .collect()
        )
        spans = []
        for _, group in groupby(
            sorted(_Span(start, end) for _, start, end in bounds),
            lambda s: s.first // _DAY,
        ):
            hourly = list(group)
            spans += (
                hourly
                if len(hourly) <= _MAX_PRUNED_HOURS
                else [_Span(hourly[0].first, hourly[-1].last)]
            )
        for span in spans:
            marker_path = f"spans/{span.folder()}/{batch_id}_{span.first}_{span.last}"
            files.write_text(self.workspace.spark, self.path(marker_path), "")
        return spans

    def _batches_within(self, spans: Sequence[_Span]) -> list[int]:
        batch_ids = set()
        for pattern in {
            pattern for span in spans for pattern in span.folders_to_search()
        }:
            for path in files.matching(
                self.workspace.spark, self.path(f"spans/{pattern}/[0-9]*")
            ):
                batch_id, start, end = map(int, path.rpartition("/")[2].split("_"))
                if any(span.overlaps(_Span(start, end)) for span in spans):
                    batch_ids.add(batch_id)
        return sorted(batch_ids)
