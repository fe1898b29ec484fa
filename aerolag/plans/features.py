"""Plans for extracting, importing, profiling and encoding training features."""

from pyspark.sql import DataFrame, SparkSession

from aerolag.functions.flights import CATEGORY_COLUMNS
from aerolag.jobs.features import build_features, import_features, land_feature_file
from aerolag.models.categories import CategoryIndexes
from aerolag.models.inputs import (
    encode_requests,
    encode_training_rows,
    filter_valid_training_rows,
)
from aerolag.models.store import get_index_store
from aerolag.operators.features import class_distribution, null_profile
from aerolag.sources.inputs import read_input, read_json_input
from aerolag.workspace import Workspace


def extract_features_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export training features for a seeded 10% sample of the flights."""
    return build_features(
        Workspace.scratch(spark), read_input(spark, data_dir, "flights")
    )


def extract_features_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export training features for all flights with known delays."""
    return build_features(
        Workspace.scratch(spark), read_input(spark, data_dir, "flights"), fraction=1.0
    )


def import_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the landed feature file into a catalog table, and return the table."""
    workspace = Workspace.scratch(spark)
    path = land_feature_file(
        workspace, read_json_input(spark, data_dir, "feature_lines")
    )
    return spark.table(import_features(workspace, path).table)


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count of each training column that contains nulls."""
    return null_profile(read_input(spark, data_dir, "training_features"))


def delay_class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival delay classes in the training table."""
    return class_distribution(read_input(spark, data_dir, "training_features"))


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved index of every carrier, origin, destination and route in the training table."""
    return _get_saved_indexes(spark, data_dir).table


def training_vectors(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the label and nine-element feature vector for each valid training row."""
    training_rows = filter_valid_training_rows(
        read_input(spark, data_dir, "training_features"), strict
    )
    encoded = encode_training_rows(
        training_rows, CategoryIndexes.fit(training_rows, CATEGORY_COLUMNS)
    )
    return encoded.select("feature_id", "delay_class", "features")


def request_vectors(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the feature vector for each scorable pending request, using the training table's category indexes."""
    tasks = read_input(spark, data_dir, "prediction_tasks")
    return encode_requests(tasks, _get_saved_indexes(spark, data_dir), strict).select(
        "task_id", "features"
    )


def _get_saved_indexes(spark: SparkSession, data_dir: str) -> CategoryIndexes:
    store = get_index_store(Workspace.scratch(spark))
    training_rows = filter_valid_training_rows(
        read_input(spark, data_dir, "training_features")
    )
    store.publish(CategoryIndexes.fit(training_rows, CATEGORY_COLUMNS))
    return store.load().model
