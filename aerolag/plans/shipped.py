"""Serving plans that use a pretrained model exported alongside the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag import layouts
from aerolag.jobs import daily, deployment
from aerolag.models.shipped import load_exported_model
from aerolag.operators.messages import RESPONSE_ROW_LAYOUT
from aerolag.operators.requests import to_queue_rows
from aerolag.plans.requests import EXAMPLE_DAY
from aerolag.session import ensure_parallelism
from aerolag.sources.inputs import read_input, stream_input
from aerolag.sources.tables import create_literal_df
from aerolag.streaming.scoring import RequestScorer
from aerolag.workspace import Workspace


def score_with_shipped_model(
    spark: SparkSession, data_dir: str, stages: str | None = None, strict: bool = False
) -> DataFrame:
    """Score queued tasks with complete inputs using the model at ``stages`` (default: ``data_dir``)."""
    queue = to_queue_rows(
        ensure_parallelism(read_input(spark, data_dir, "prediction_tasks")),
        "task",
        "task_id",
    )
    scored = deployment.score_queued_requests(
        Workspace.scratch(spark), queue, stages or data_dir, strict
    )
    return scored.select(
        F.col("source_id").alias("task_id"),
        *layouts.REQUEST.columns,
        "route",
        "prediction"
    )


def serve_daily_results(
    spark: SparkSession, data_dir: str, day: daily.Day = EXAMPLE_DAY
) -> DataFrame:
    """Backfill results for all request days and return the given day's predictions with delay labels."""
    workspace = Workspace.scratch(spark)
    queue = to_queue_rows(
        read_input(spark, data_dir, "prediction_tasks"), "task", "task_id"
    )
    daily.backfill(workspace, queue, model=load_exported_model(spark, data_dir).model)
    request_cols = [
        "requested_at",
        "carrier",
        "flight_date",
        "origin",
        "dest",
        "distance",
        "dep_delay",
    ]
    results = daily.get_results_for_day(daily.result_collection(workspace), day)
    return results.select(
        F.col("source_id").alias("task_id"), *request_cols, "prediction", "delay_label"
    )


def ship_retrained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy the exported model and evaluate it against a retrained challenger on all operated flights.

    Return metrics and deployment status for both models.
    """
    workspace = Workspace.scratch(spark)
    deployment.deploy(workspace, data_dir)
    features = read_input(spark, data_dir, "training_features")
    flights = ensure_parallelism(read_input(spark, data_dir, "flights"))
    rows = [
        (
            name,
            confusion.rows,
            confusion.majority_rows,
            confusion.correct_rows,
            deployed,
        )
        for name, confusion, deployed in deployment.run_champion_challenger(
            workspace, features, flights
        )
    ]
    schema = "model_name string, flight_count bigint, majority_count bigint, correct_count bigint, deployed boolean"
    return create_literal_df(spark, rows, schema)


def stream_shipped_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request topic with the exported model and return the decoded response messages."""
    job = RequestScorer(Workspace.scratch(spark), stages=data_dir)
    job.catch_up(stream_input(spark, data_dir, "request_messages"))
    published = layouts.RESPONSE_MESSAGE.decode(
        ensure_parallelism(job.responses.read()), "payload"
    )
    decoded = published.select(
        F.col("msg_key").cast("string"), "uuid", *RESPONSE_ROW_LAYOUT.columns
    )
    return decoded.withColumnRenamed("requested_at", "timestamp")
