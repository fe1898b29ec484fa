"""Monitoring plans for the real-time prediction service and model input quality."""

from pyspark.sql import DataFrame, SparkSession

from aerolag.models.inputs import filter_valid_training_rows
from aerolag.operators import input_health, messages, service_health
from aerolag.operators.distances import published_distances
from aerolag.sources.inputs import read_input, read_json_input


def reconcile_requests_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unanswered requests and orphaned, duplicate or conflicting responses."""
    return service_health.reconcile(*_read_topics(spark, data_dir))


def response_latency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily response counts and latency for real-time requests."""
    return service_health.daily_latency(*_read_topics(spark, data_dir))


def served_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of served predictions against actual delay classes."""
    responses = read_json_input(spark, data_dir, "response_messages")
    return service_health.served_confusion(
        responses, read_input(spark, data_dir, "flights")
    )


def served_accuracy_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of served predictions by days between request and flight."""
    responses = read_json_input(spark, data_dir, "response_messages")
    return service_health.accuracy_by_lead_time(
        responses, read_input(spark, data_dir, "flights")
    )


def frequent_request_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent routes in the request topic."""
    return messages.frequent_routes(
        read_json_input(spark, data_dir, "request_messages")
    )


def request_enrichment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count queued requests with incorrect calendar fields or distances, per day."""
    distances = published_distances(read_input(spark, data_dir, "distance_lines"))
    return input_health.enrichment_audit(
        read_input(spark, data_dir, "prediction_tasks"), distances
    )


def unseen_request_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carriers, airports and routes in queued requests that are absent from the valid training rows."""
    training_df = filter_valid_training_rows(
        read_input(spark, data_dir, "training_features")
    )
    return input_health.find_unseen_categories(
        read_input(spark, data_dir, "prediction_tasks"), training_df
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between requests and training data to indicate when to retrain."""
    return input_health.feature_drift(
        read_input(spark, data_dir, "prediction_tasks"),
        read_input(spark, data_dir, "training_features"),
    )


def _read_topics(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_json_input(spark, data_dir, "request_messages"),
        read_json_input(spark, data_dir, "response_messages"),
    )
