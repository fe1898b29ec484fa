"""Jobs that build the training feature file and import it into the catalog."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from aerolag import layouts
from aerolag.operators.features import (
    FEATURE_ORDER,
    sample_rows,
    select_features,
    filter_known_delays,
)
from aerolag.session import materialize
from aerolag.sources.catalog import replace_table
from aerolag.sources.files import validate_overwrite_path
from aerolag.sources.inputs import with_row_key
from aerolag.sources.jsonl import read_external_jsonl, read_jsonl, write_jsonl
from aerolag.workspace import Workspace

log = logging.getLogger(__name__)

# Default fraction and seed used to sample raw flights for training.
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 27

TRAINING_TABLE = "training_features"


class ImportReport(NamedTuple):
    table: str
    file_rows: int
    table_rows: int


def feature_export_path(workspace: Workspace) -> str:
    return workspace.path("features", "export")


def read_feature_export(workspace: Workspace) -> DataFrame:
    return read_jsonl(workspace.spark, feature_export_path(workspace), layouts.FEATURES)


def extract_features(
    flights_df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Extract features from a seeded sample of raw flights, keeping ``flight_id`` and ``row_key``."""
    sample_df = sample_rows(
        with_row_key(flights_df), fraction, seed, key=["flight_id", "row_key"]
    )
    return select_features(
        filter_known_delays(sample_df), keep=["flight_id", "row_key"]
    )


def build_features(
    workspace: Workspace,
    flights_df: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
    single_file: bool = False,
) -> DataFrame:
    """Overwrite the sorted, bzip2-compressed feature export, and return its rows with their ``flight_id``."""
    # Materialize so the raw flights are scanned only once: the sort reads its input twice and the caller once more.
    features_df = materialize(extract_features(flights_df, fraction, seed))
    write_jsonl(
        features_df,
        feature_export_path(workspace),
        layouts.FEATURES,
        # The row key avoids skew by letting the sort split a heavily duplicated leg across tasks.
        order=[*FEATURE_ORDER, "row_key"],
        single_file=single_file,
        compression="bzip2",
    )
    return features_df.drop("row_key")


def land_feature_file(workspace: Workspace, lines_df: DataFrame) -> str:
    """Write the raw feature lines in ``line_text`` as compressed text files, and return their path."""
    path = validate_overwrite_path(
        workspace.spark, workspace.path("features", "delivery")
    )
    lines_df.select("line_text").write.mode("overwrite").text(path, compression="bzip2")
    return path


def import_features(workspace: Workspace, path: str) -> ImportReport:
    """Overwrite the training table with a feature file, counting the file's rows in the same pass."""
    observation = Observation()
    features_df = read_external_jsonl(workspace.spark, path, layouts.FEATURES)
    table = replace_table(
        workspace,
        TRAINING_TABLE,
        features_df.observe(observation, F.count("*").alias("rows")),
    )
    report = ImportReport(
        table, observation.get["rows"], workspace.spark.table(table).count()
    )
    log.info(
        "Read %d rows from %s; %s now has %d",
        report.file_rows,
        path,
        table,
        report.table_rows,
    )
    return report
