"""Readers for the service's input tables, each a Parquet file or directory under the data directory."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.session import ensure_parallelism


def input_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_input(
    spark: SparkSession, data_dir: str, table: str, view: str | None = None
) -> DataFrame:
    """Read an input table, and register it as a temporary view if ``view`` is given."""
    df = spark.read.parquet(input_path(data_dir, table))
    if view:
        df.createOrReplaceTempView(view)
    return df


def read_json_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table of JSON strings, repartitioning if it compresses into too few splits to parse in parallel."""
    return ensure_parallelism(read_input(spark, data_dir, table))


def stream_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table as a stream that picks up files as they are added."""
    return stream_parquet(spark, input_path(data_dir, table))


def stream_parquet(
    spark: SparkSession, path: str, max_bytes_per_trigger: int = 64 * 1024**3
) -> DataFrame:
    """Stream a Parquet file or directory, processing any backlog in micro-batches of bounded size."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    # The file source treats a plain path as a directory, whereas a glob can also match a single file.
    pattern = f"{parent}{separator}{{{name}}}"
    schema = spark.read.parquet(path).schema
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(pattern)
    )


def with_row_key(df: DataFrame) -> DataFrame:
    """Add ``row_key``, a deterministic hash that does not depend on partitioning.

    Parquet scans hash the file name and row index, which distinguishes exact duplicates. Sources without
    this metadata fall back to hashing the column values.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        return df.withColumn(
            "row_key", F.xxhash64(metadata["file_name"], metadata["row_index"])
        )
    except AnalysisException:
        return df.withColumn("row_key", F.xxhash64(*df.columns))


def file_row_index(df: DataFrame) -> Column:
    """Return each row's index within its Parquet file, or 0 if the source does not provide one."""
    try:
        row_index = df.metadataColumn("_metadata")["row_index"]
        df.select(row_index)
        return row_index
    except AnalysisException:
        return F.lit(0)
