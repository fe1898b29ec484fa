"""Daily batch scoring: extract requests into daily partitions, score them, and load the results.

Each step accepts multiple days and processes them in one Spark job.
"""

import datetime as dt
import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag import layouts
from aerolag.functions.flights import delay_label
from aerolag.functions.times import parse_day, utc_date, is_within_date_range
from aerolag.functions.values import checksum
from aerolag.models.shipped import Scorer
from aerolag.models.store import get_classifier_store
from aerolag.operators.requests import (
    filter_accepted,
    validate_requests,
    filter_rejected,
)
from aerolag.session import cached
from aerolag.sources.jsonl import DailyJsonlStore
from aerolag.sources.tables import Collection, KeyedTable, create_literal_df
from aerolag.workspace import Workspace

log = logging.getLogger(__name__)

Day = str | dt.date

RESULT_SCHEMA = f"result_day date, {layouts.DAILY_RESULT.schema}"

_BACKFILL_CHECKPOINT_SCHEMA = "day date, checksum string"


def request_folders(workspace: Workspace) -> DailyJsonlStore:
    return DailyJsonlStore(
        workspace.spark, workspace.path("daily", "requests"), layouts.QUEUED_REQUEST
    )


def result_folders(workspace: Workspace) -> DailyJsonlStore:
    return DailyJsonlStore(
        workspace.spark, workspace.path("daily", "results"), layouts.DAILY_RESULT
    )


def unscorable_folders(workspace: Workspace) -> DailyJsonlStore:
    return DailyJsonlStore(
        workspace.spark,
        workspace.path("quarantine", "daily"),
        layouts.UNSCORABLE_REQUEST,
    )


def result_collection(workspace: Workspace) -> Collection:
    """Return the results collection that the site reads."""
    return Collection(
        workspace.spark,
        workspace.path("daily", "collection"),
        RESULT_SCHEMA,
        ["result_day"],
    )


def backfill_checkpoint_table(workspace: Workspace) -> KeyedTable:
    """Return the table of backfilled days, each with the checksum of its requests at load time."""
    return KeyedTable(
        workspace.spark,
        workspace.path("daily", "checksums"),
        _BACKFILL_CHECKPOINT_SCHEMA,
        ["day"],
    )


def fetch_days(workspace: Workspace, queue_df: DataFrame, days: Iterable[Day]) -> None:
    """Overwrite the request partitions for the given days with the queued requests made on those days."""
    target_days = _parse_days(days)
    requested_at = F.col("requested_at")
    is_target_day = is_within_date_range(
        requested_at, target_days[0], target_days[-1]
    ) & utc_date(requested_at).isin(target_days)
    request_folders(workspace).replace(queue_df.filter(is_target_day), target_days)


def score_days(
    workspace: Workspace,
    days: Iterable[Day],
    model: Scorer | None = None,
    source: DailyJsonlStore | None = None,
) -> None:
    """Score the given days and overwrite their result partitions, quarantining requests that cannot be scored.

    Defaults to the workspace's current classifier and the partitions written by :func:`fetch_days`.
    """
    target_days = _parse_days(days)
    model = model or get_classifier_store(workspace).load().model
    with cached(
        validate_requests((source or request_folders(workspace)).read(target_days))
    ) as validated_df:
        unscorable_folders(workspace).replace(
            filter_rejected(validated_df), target_days
        )
        result_folders(workspace).replace(
            model.score_requests(filter_accepted(validated_df)), target_days
        )


def load_daily_results(
    workspace: Workspace, days: Iterable[Day], collection: Collection | None = None
) -> None:
    """Append the result partitions for the given days to the collection, without deduplicating."""
    (collection or result_collection(workspace)).append(
        _read_results(workspace, _parse_days(days))
    )


def get_results_for_day(collection: Collection, day: Day) -> DataFrame:
    """Return the stored results for requests made on a UTC day, adding ``delay_label``. Does not run scoring."""
    results_df = collection.read().filter(F.col("result_day") == parse_day(day))
    return results_df.withColumn("delay_label", delay_label(F.col("prediction")))


def backfill(
    workspace: Workspace,
    queue_df: DataFrame,
    first_day: Day | None = None,
    last_day: Day | None = None,
    days_per_pass: int = 62,
    model: Scorer | None = None,
    collection: Collection | None = None,
) -> list[dt.date]:
    """Fetch, score and load the days in a date range that have new or changed requests, and return those days.

    Days are checkpointed after each pass, but a late-arriving request causes its day to be reprocessed. Each pass
    overwrites its partitions in every output, including the collection, so reprocessing a day or retrying an
    interrupted pass creates no duplicates.
    """
    queue_df = queue_df.filter(
        is_within_date_range(
            F.col("requested_at"),
            first_day and parse_day(first_day),
            last_day and parse_day(last_day),
        )
    )
    checksums_df = queue_df.groupBy(utc_date(F.col("requested_at"))).agg(
        checksum(layouts.QUEUED_REQUEST.columns)
    )
    pending_checksums = dict(
        checksums_df.subtract(backfill_checkpoint_table(workspace).read()).collect()
    )
    pending_days = sorted(pending_checksums)
    if not pending_days:
        return []
    model = model or get_classifier_store(workspace).load().model
    for start in range(0, len(pending_days), days_per_pass):
        days = pending_days[start : start + days_per_pass]
        fetch_days(workspace, queue_df, days)
        score_days(workspace, days, model)
        (collection or result_collection(workspace)).replace_partitions(
            _read_results(workspace, days)
        )
        checkpoint_rows = [(day, pending_checksums[day]) for day in days]
        backfill_checkpoint_table(workspace).upsert(
            create_literal_df(
                workspace.spark, checkpoint_rows, _BACKFILL_CHECKPOINT_SCHEMA
            )
        )
        log.info("Finished %d request days from %s to %s", len(days), days[0], days[-1])
    return pending_days


def _read_results(workspace: Workspace, days: Sequence[dt.date]) -> DataFrame:
    return result_folders(workspace).read(days).withColumnRenamed("day", "result_day")


def _parse_days(days: Iterable[Day]) -> list[dt.date]:
    parsed_days = sorted({parse_day(day) for day in days})
    if not parsed_days:
        raise ValueError("Give at least one day")
    return parsed_days
