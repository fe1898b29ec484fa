"""Plans for publishing, queuing and batch scoring prediction requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag import layouts
from aerolag.functions.times import parse_day
from aerolag.jobs import daily, requests
from aerolag.jobs.training import publish_classifier, train_regressor
from aerolag.operators import messages
from aerolag.operators.distances import published_distances
from aerolag.operators.requests import to_queue_rows
from aerolag.session import ensure_parallelism
from aerolag.sources.inputs import read_input, read_json_input
from aerolag.workspace import Workspace

EXAMPLE_DAY = "2024-12-20"


def publish_realtime_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each accepted form as a request message with a unique ID."""
    forms, distances = _read_forms_and_distances(spark, data_dir)
    return requests.publish_forms(
        Workspace.scratch(spark), ensure_parallelism(forms), distances
    )


def enqueue_batch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue pending tasks and accepted forms, and return the full queue."""
    workspace = Workspace.scratch(spark)
    requests.enqueue_tasks(workspace, read_input(spark, data_dir, "prediction_tasks"))
    requests.enqueue_forms(workspace, *_read_forms_and_distances(spark, data_dir))
    return requests.request_queue(workspace).read()


def rejected_request_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine forms that cannot be scored and return them with their rejection reasons."""
    rejected = requests.quarantine_invalid_forms(
        Workspace.scratch(spark), *_read_forms_and_distances(spark, data_dir)
    )
    return rejected.select(
        "form_id", "reason", "origin", "dest", "flight_date", "dep_delay", "carrier"
    )


def regress_request_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the regressor and predict the arrival delay in minutes for each accepted form."""
    workspace = Workspace.scratch(spark)
    train_regressor(workspace, read_input(spark, data_dir, "training_features"))
    predictions = requests.predict_delays(
        workspace, *_read_forms_and_distances(spark, data_dir)
    )
    return predictions.select("form_id", "distance", "predicted_delay")


def decode_request_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode request messages into typed columns."""
    decoded = messages.decode_requests(
        read_json_input(spark, data_dir, "request_messages")
    )
    return decoded.select(
        "msg_id", "well_formed", *layouts.REQUEST_MESSAGE.columns, "route"
    )


def request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each real-time request and its prediction, if any."""
    return messages.request_status(
        read_json_input(spark, data_dir, "request_messages"),
        read_json_input(spark, data_dir, "response_messages"),
    )


def daily_results_report(
    spark: SparkSession, data_dir: str, day: daily.Day = EXAMPLE_DAY
) -> DataFrame:
    """Return predictions and delay labels for requests made on the given day."""
    return messages.get_results_for_day(
        read_json_input(spark, data_dir, "response_messages"), parse_day(day)
    )


def fetch_daily_requests(
    spark: SparkSession, data_dir: str, day: daily.Day = EXAMPLE_DAY
) -> DataFrame:
    """Extract one day's tasks into a daily partition and return its rows."""
    workspace = Workspace.scratch(spark)
    daily.fetch_days(workspace, _read_queued_tasks(spark, data_dir), [day])
    partition_df = daily.request_folders(workspace).read([parse_day(day)])
    return partition_df.select(
        F.col("source_id").alias("task_id"), *layouts.REQUEST.columns
    )


def score_daily_requests(
    spark: SparkSession, data_dir: str, day: daily.Day = EXAMPLE_DAY
) -> DataFrame:
    """Score one daily partition of tasks with the saved classifier and return the results."""
    workspace = Workspace.scratch(spark)
    publish_classifier(workspace, read_input(spark, data_dir, "training_features"))
    daily.fetch_days(workspace, _read_queued_tasks(spark, data_dir), [day])
    daily.score_days(workspace, [day])
    partition_df = daily.result_folders(workspace).read([parse_day(day)])
    return partition_df.select(
        F.col("source_id").alias("task_id"),
        *layouts.REQUEST.columns,
        "route",
        "prediction"
    )


def backfill_daily_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch, score and load every request day, and return the results collection."""
    workspace = Workspace.scratch(spark)
    publish_classifier(workspace, read_input(spark, data_dir, "training_features"))
    daily.backfill(workspace, _read_queued_tasks(spark, data_dir))
    results = daily.result_collection(workspace).read()
    return results.withColumnsRenamed(
        {"source_id": "task_id", "result_day": "request_day"}
    ).select(
        "task_id",
        "request_day",
        "carrier",
        "route",
        "flight_date",
        "dep_delay",
        "distance",
        "prediction",
    )


def _read_forms_and_distances(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    distances = published_distances(read_input(spark, data_dir, "distance_lines"))
    return read_input(spark, data_dir, "request_forms"), distances


def _read_queued_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_queue_rows(
        read_input(spark, data_dir, "prediction_tasks"), "task", "task_id"
    )
