"""Spark session setup, library configuration and shared checkpoint storage."""

import functools
import math
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES_KEY = "spark.aerolag.maxBroadcastBytes"
MAX_GROUP_ROWS_KEY = "spark.aerolag.maxGroupRows"
MAX_TASK_ROWS_KEY = "spark.aerolag.maxTaskRows"


def build_session(
    app_name: str = "aerolag",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Resource sizing is left to ``spark-submit`` and ``conf``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Streams checkpoint small lookup tables in every batch; let Spark clean them up once unreferenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Capturing each expression's Python call site costs more per micro-batch than building the expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(64 * 1024 * 1024)))


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is sorted across multiple tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "500000"))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the approximate row limit for a task that holds its whole partition in memory."""
    return int(spark.conf.get(MAX_TASK_ROWS_KEY, "500000"))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses every core and respects the per-task row limit."""
    return max(
        math.ceil(row_count / get_max_task_rows(spark)),
        spark.sparkContext.defaultParallelism,
    )


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors for checkpoints and scratch workspaces.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local mode falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _get_temp_dir().name)
    return configured_dir or sc.getCheckpointDir()


@functools.cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="aerolag-", ignore_cleanup_errors=True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse across multiple writes, and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits across all cores before expensive per-row work.

    A large input already has a split for most cores and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
