"""Table storage: unkeyed tables on any Spark data source, append-only logs and keyed tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from aerolag.operators.joins import broadcast_if_small
from aerolag.operators.keys import latest_per_key, filter_by_key
from aerolag.sources import files
from aerolag.sources.files import FolderSeries

_BUCKET_COLUMN = "_bucket"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    # limit(0) tells the optimizer that the relation is empty, so it can skip the scan.
    return spark.createDataFrame([], schema).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding the Python workers that ``createDataFrame`` would start."""
    records = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        F.inline(records.cast(ArrayType(StructType.fromDDL(schema))))
    )


def column_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names


def partitioned_writer(df: DataFrame, partition_cols: Sequence[str]) -> DataFrameWriter:
    """Return a partitioned writer that balances file sizes by coalescing small partitions and splitting skewed ones."""
    return df.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols)


@dataclass(frozen=True)
class Collection:
    """A table with no primary key, backed by files under ``path`` or by a connector configured with ``options``."""

    spark: SparkSession
    path: str | None
    schema: str
    partition_by: Sequence[str] = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read all rows. Spark pushes filters on the result down to the data source."""
        if self.path and not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        # Pass the schema only for file sources; most connectors reject a user-specified schema.
        df = self.spark.read.load(
            self.path, self.format, self.schema if self.path else None, **self.options
        )
        return df.select(column_names(self.schema))

    def append(self, df: DataFrame) -> None:
        self._writer(df).save(self.path, mode="append")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._writer(df).option("partitionOverwriteMode", "dynamic").save(
            self.path, mode="overwrite"
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.select(column_names(self.schema))
        writer = (
            partitioned_writer(df, self.partition_by) if self.partition_by else df.write
        )
        return writer.format(self.format).options(**self.options)


@dataclass(frozen=True)
class AppendLog:
    """An append-only log of Parquet batches. Appends are idempotent per batch ID."""

    spark: SparkSession
    path: str
    schema: str

    @property
    def batches(self) -> FolderSeries:
        return FolderSeries(self.spark, self.path)

    def append(self, df: DataFrame, batch_id: int | None = None) -> int:
        """Write a batch under ``batch_id`` (by default the next ID), and return the ID."""
        writer = df.select(column_names(self.schema)).write.mode("overwrite")
        return self.batches.commit(writer.parquet, batch_id)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        selected_ids = self.batches.numbers() if batch_ids is None else batch_ids
        if not selected_ids:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self.batches.path, selected_ids)
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, stored as a short log of upserts in plain Parquet.

    The row with the highest ``version`` wins regardless of write order; without a version column, the latest
    upsert wins. Once the log exceeds ``max_batches``, it is compacted into a segment that starts a new generation,
    hash-partitioned by key into ``buckets`` directories. Segments merge like carries in a binary counter:
    generation 12 holds the changes since generation 8, which holds everything earlier. After n compactions,
    log2(n) + 1 therefore bounds both the rewrites per row and the compacted segments per read. Cleanup of
    superseded generations is left to the storage retention policy.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    version: str | None = None
    max_batches: int = 30
    buckets: int = 1

    def upsert(self, updates_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert rows, creating the table if it does not exist.

        Without a version column, keys must be unique in ``updates_df``. Streaming callers pass ``batch_id`` so
        that a replayed batch is ignored.
        """
        generation, last_batch_id = self.revision()
        batch_id = last_batch_id + 1 if batch_id is None else batch_id
        df = updates_df.select(column_names(self.schema))
        if self.version:
            df = latest_per_key(df, self.keys, self.version)
        batch_df = df.withColumn("_batch", F.lit(batch_id).cast("long"))
        self._log(generation).append(
            batch_df.sortWithinPartitions(*self.keys), batch_id
        )
        if len(self._unfolded(generation)) > self.max_batches:
            self._fold(into=generation + 1)

    def revision(self) -> tuple[int, int]:
        """Return the current generation and its last batch ID. The pair changes whenever the table does."""
        generation = self._generation()
        return generation, max(self._log(generation).batches.numbers(), default=-1)

    def read(self) -> DataFrame:
        return self._resolve(self._parts()).drop("_batch", _BUCKET_COLUMN)

    def fetch(self, **key: object) -> DataFrame:
        """Look up a row by key. Only its bucket is scanned, and sorted files allow row group skipping."""
        schema = StructType.fromDDL(self.schema)
        bucket = self._bucket(
            *(F.lit(key[name]).cast(schema[name].dataType) for name in self.keys)
        )
        return self._resolve(
            [filter_by_key(df, **key, _bucket=bucket) for df in self._parts()]
        ).drop("_batch", _BUCKET_COLUMN)

    def fetch_all(self, keys_df: DataFrame) -> DataFrame:
        """Look up the rows for the keys in ``keys_df``, filtering with a semi join before deduplicating."""
        segments = self._parts()
        if segments:
            distinct_keys_df = broadcast_if_small(keys_df.select(*self.keys).distinct())
            segments = [
                df.join(distinct_keys_df, list(self.keys), "semi").select(df.columns)
                for df in segments
            ]
        return self._resolve(segments).drop("_batch", _BUCKET_COLUMN)

    def compact(self) -> None:
        """Compact the table into one segment so that reads need no shuffle. Run only while no job is writing."""
        if len(self._parts()) > 1:
            self._fold(into=2 ** self._generation().bit_length())

    def _fold(self, into: int) -> None:
        _, last_batch_id = self.revision()
        df = self._resolve(
            self._parts(after=_previous_compacted_generation(into))
        ).hint("rebalance", _BUCKET_COLUMN)
        writer = (
            df.sortWithinPartitions(_BUCKET_COLUMN, *self.keys)
            .write.partitionBy(_BUCKET_COLUMN)
            .mode("overwrite")
        )

        def write_generation(generation_dir: str) -> None:
            writer.parquet(f"{generation_dir}/folded")
            # Commit an empty batch under the last batch ID so that a replay of it is still ignored.
            self._log(into).batches.commit(lambda _: None, last_batch_id)

        self._generations().commit(write_generation, into)

    def _parts(self, after: int = 0) -> list[DataFrame]:
        """Return the log batches and compacted segments since generation ``after``. Keys are unique within each."""
        generation = self._generation()
        log = self._log(generation)
        bucket = self._bucket(*map(F.col, self.keys))
        segments = [
            log.read([batch_id]).withColumn(_BUCKET_COLUMN, bucket)
            for batch_id in self._unfolded(generation)
        ]
        while generation > after:
            compacted_path = f"{self._generations().path(generation)}/folded"
            segments.append(
                self.spark.read.schema(f"{log.schema}, {_BUCKET_COLUMN} int").parquet(
                    compacted_path
                )
            )
            generation = _previous_compacted_generation(generation)
        return segments

    def _resolve(self, segments: Sequence[DataFrame]) -> DataFrame:
        if len(segments) > 1:
            return latest_per_key(
                reduce(DataFrame.union, segments), self.keys, self.version or "_batch"
            )
        return segments[0] if segments else create_empty_df(self.spark, self.schema)

    def _bucket(self, *key: Column) -> Column:
        return F.pmod(F.xxhash64(*key), F.lit(self.buckets)).cast("int")

    def _unfolded(self, generation: int) -> list[int]:
        batch_ids = self._log(generation).batches.numbers()
        return batch_ids[1:] if generation else batch_ids

    def _generation(self) -> int:
        """Find the latest generation by exponential search, because listing slows down as generations accumulate."""
        generations, step = self._generations(), 1
        while generations.is_whole(2 * step):
            step *= 2
        latest = 0
        while step:
            latest += step * generations.is_whole(latest + step)
            step //= 2
        return latest

    def _generations(self) -> FolderSeries:
        return FolderSeries(self.spark, self.path)

    def _log(self, generation: int) -> AppendLog:
        return AppendLog(
            self.spark,
            self._generations().path(generation),
            f"{self.schema}, _batch bigint",
        )


def _previous_compacted_generation(generation: int) -> int:
    """Return ``generation`` with its lowest set bit cleared."""
    return generation & (generation - 1)
