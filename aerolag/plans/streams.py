"""Plans that run the streaming jobs until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from aerolag.jobs.distances import load_distances
from aerolag.jobs.training import publish_classifier
from aerolag.sources.inputs import read_input, stream_input
from aerolag.streaming.deadlines import DeadlineWatch
from aerolag.streaming.intake import FormEnricher, MessageScreen, RequestArchiver
from aerolag.streaming.responses import (
    LatestResponses,
    PredictionMix,
    ResponseTableBuilder,
)
from aerolag.streaming.scoring import ConsoleMonitor, FormScorer, RequestScorer
from aerolag.streaming.totals import HourlyDemand, RunningDistances
from aerolag.workspace import Workspace


def stream_enrich_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the form stream into typed columns and enrich it from the stored distance table."""
    workspace = Workspace.scratch(spark)
    load_distances(workspace, read_input(spark, data_dir, "distance_lines"))
    job = FormEnricher(workspace)
    job.catch_up(stream_input(spark, data_dir, "request_forms"))
    return job.enriched.read()


def stream_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request messages that fail validation, with their rejection reasons."""
    job = MessageScreen(Workspace.scratch(spark))
    job.catch_up(stream_input(spark, data_dir, "request_messages"))
    return job.rejects.read()


def stream_archive_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the request topic into daily partitions, and return the archive."""
    job = RequestArchiver(Workspace.scratch(spark))
    job.catch_up(stream_input(spark, data_dir, "request_messages"))
    return job.archive.read().selectExpr(
        "source_id AS msg_id", "day AS request_day", "requested_at", "payload"
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request topic, and return the response table."""
    job = RequestScorer(_workspace_with_model(spark, data_dir))
    job.catch_up(stream_input(spark, data_dir, "request_messages"))
    return job.table.read().drop("position")


def stream_forms_to_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the form stream end to end, store the predictions and return each form's outcome."""
    workspace = _workspace_with_model(spark, data_dir)
    load_distances(workspace, read_input(spark, data_dir, "distance_lines"))
    job = FormScorer(workspace)
    job.catch_up(stream_input(spark, data_dir, "request_forms"))
    return job.outcomes()


def stream_console_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print each batch of scored requests, and return how many of each class went by."""
    job = ConsoleMonitor(_workspace_with_model(spark, data_dir))
    job.catch_up(stream_input(spark, data_dir, "request_messages"))
    return job.tally.read()


def stream_latest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest response message for each request ID."""
    job = LatestResponses(Workspace.scratch(spark))
    job.catch_up(stream_input(spark, data_dir, "response_messages"))
    return job.table.read()


def stream_response_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the response table from the response topic and return it."""
    job = ResponseTableBuilder(Workspace.scratch(spark))
    job.catch_up(stream_input(spark, data_dir, "response_messages"))
    return job.table.read().drop("position")


def stream_prediction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily distribution of served predictions, deduplicated by request ID."""
    job = PredictionMix(Workspace.scratch(spark))
    job.catch_up(stream_input(spark, data_dir, "response_messages"))
    return job.counts()


def stream_overdue_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request messages that received no response within ten seconds."""
    job = DeadlineWatch(Workspace.scratch(spark))
    job.catch_up(
        stream_input(spark, data_dir, "request_messages"),
        stream_input(spark, data_dir, "response_messages"),
    )
    return job.overdue()


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running request counts per hour and origin airport."""
    job = HourlyDemand(Workspace.scratch(spark))
    job.catch_up(stream_input(spark, data_dir, "request_messages"))
    return job.table.read()


def stream_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean distance per route from the flight stream."""
    job = RunningDistances(Workspace.scratch(spark))
    job.catch_up(stream_input(spark, data_dir, "flights"))
    return job.table.read()


def _workspace_with_model(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace.scratch(spark)
    publish_classifier(workspace, read_input(spark, data_dir, "training_features"))
    return workspace
