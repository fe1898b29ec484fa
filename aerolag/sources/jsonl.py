"""Read and write JSON Lines files, either unpartitioned or partitioned by day."""

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.json_records import WRITE_OPTIONS, Layout
from aerolag.functions.times import utc_date
from aerolag.functions.values import is_blank
from aerolag.operators.ranking import with_global_row_numbers
from aerolag.sources import files
from aerolag.sources.tables import create_empty_df, partitioned_writer


def write_jsonl(
    df: DataFrame,
    path: str,
    layout: Layout,
    *,
    order: Sequence[str],
    single_file: bool,
    compression: str = "none",
) -> None:
    """Overwrite an export so that its rows are sorted by ``order`` when the files are read in name order.

    Adaptive query execution sizes the files. Each is written by one task, so use ``single_file`` only for small data.
    """
    sorted_df = (
        df.repartition(1).sortWithinPartitions(*order)
        if single_file
        else df.orderBy(*order)
    )
    writer = sorted_df.select(layout.under_json_names()).write.options(**WRITE_OPTIONS)
    writer.json(
        files.validate_overwrite_path(df.sparkSession, path),
        mode="overwrite",
        compression=compression,
    )


def read_jsonl(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read the output of :func:`write_jsonl`, preserving NaN values and microsecond precision."""
    return _create_reader(spark, layout.json_schema).json(path).toDF(*layout.columns)


def _create_reader(spark: SparkSession, schema: str) -> DataFrameReader:
    return spark.read.schema(schema).option("timeZone", "UTC")


def read_external_jsonl(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read an external file, optionally compressed, into one row per non-blank line.

    Malformed lines become all-null rows and fields of the wrong type become null, so no record is silently dropped.
    """
    return decode_lines(spark.read.text(path).toDF("line_text"), layout).select(
        layout.columns
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a directory's files in name order, as ``line_no`` and ``line_text``."""
    lines_df = spark.read.text(path).select(
        F.col("value").alias("line_text"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        # Tasks read each split sequentially, so this ID preserves line order within a split.
        F.monotonically_increasing_id().alias("in_split"),
    )
    numbered_df = with_global_row_numbers(
        lines_df, ["file_path", "file_block_start", "in_split"]
    )
    return numbered_df.select(F.col("position").alias("line_no"), "line_text")


def decode_lines(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse ``line_text`` as JSON, skipping blank lines."""
    return layout.decode(lines_df.filter(~is_blank(F.col("line_text"))), "line_text")


@dataclass(frozen=True)
class DailyJsonlStore:
    """A JSON Lines dataset partitioned by the UTC date of ``requested_at``."""

    spark: SparkSession
    root: str
    layout: Layout

    def path(self, day: dt.date) -> str:
        return f"{self.root}/day={day.isoformat()}"

    def days(self) -> set[dt.date]:
        partition_paths = files.matching(self.spark, f"{self.root}/day=*")
        return {
            dt.date.fromisoformat(path.rpartition("=")[2]) for path in partition_paths
        }

    def read(self, days: Iterable[dt.date] | None = None) -> DataFrame:
        """Read only the partitions for ``days`` (by default all), including the ``day`` column."""
        existing_days = self.days() if days is None else self.days().intersection(days)
        if not existing_days:
            return create_empty_df(self.spark, f"{self.layout.schema}, day date")
        reader = _create_reader(
            self.spark, f"{self.layout.json_schema}, day date"
        ).option("basePath", self.root)
        df = reader.json([self.path(day) for day in sorted(existing_days)])
        return df.select(
            *(F.col(field.name).alias(field.column) for field in self.layout.fields),
            "day",
        )

    def replace(self, df: DataFrame, days: Iterable[dt.date]) -> None:
        """Overwrite the partitions for ``days``, clearing any absent from ``df``. All rows must fall on those days."""
        stale_days = self.days().intersection(days)
        if stale_days:
            incoming_days_df = df.select(
                utc_date(F.col("requested_at")).alias("day")
            ).distinct()
            stale_days -= {row.day for row in incoming_days_df.collect()}
        self._replace_partitions(df)
        for day in stale_days:
            partition_path = files.validate_overwrite_path(self.spark, self.path(day))
            create_empty_df(self.spark, self.layout.json_schema).write.json(
                partition_path, mode="overwrite"
            )

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its own subpartition of each day. A replay overwrites only those subpartitions."""
        self._replace_partitions(df, batch=F.lit(batch_id))

    def _replace_partitions(self, df: DataFrame, **subpartition_cols: Column) -> None:
        partition_cols = {"day": utc_date(F.col("requested_at")), **subpartition_cols}
        output_df = df.withColumns(partition_cols).select(
            *self.layout.under_json_names(), *partition_cols
        )
        writer = partitioned_writer(output_df, list(partition_cols))
        writer.options(partitionOverwriteMode="dynamic", **WRITE_OPTIONS).json(
            self.root, mode="overwrite"
        )
