"""Size-balanced sharding over a fixed set of virtual slots, using only DataFrame functions.

Each record is hashed to one of a few thousand slots. A small, versioned map assigns each slot to a shard.
Rebalancing updates that map, so only records in reassigned slots have to move.
"""

import heapq
import itertools
import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolag.llm.corpus import flatten_row_struct, text_or_empty
from aerolag.llm.repeats import with_occurrence_numbers
from aerolag.llm.scratch import scratch_path, materialize
from aerolag.operators.ranking import sum_preceding
from aerolag.sources.files import FolderSeries, read_text, write_text

_UNASSIGNED = -1
_RECORD_KEY = ["id_hash", "text_hash"]
_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2


@dataclass(frozen=True)
class SlotMap:
    """Mapping from virtual slot to shard."""

    shards: int
    owners: list[int]

    @classmethod
    def blank(cls, num_slots: int) -> "SlotMap":
        return cls(0, [_UNASSIGNED] * num_slots)

    def rebalanced(
        self, slot_bytes: Sequence[int], shards: int, tolerance: float = 0.01
    ) -> "SlotMap":
        """Return a map balanced across ``shards`` shards with minimal slot reassignment.

        A shard more than ``tolerance`` above the target size releases slots that fit within its excess. Released
        and unassigned slots are then assigned, largest first, to the least loaded shard.
        """
        owners = [owner if owner < shards else _UNASSIGNED for owner in self.owners]
        loads = [0] * shards
        for owner, size in zip(owners, slot_bytes, strict=True):
            if owner != _UNASSIGNED:
                loads[owner] += size
        target_load = sum(slot_bytes) / shards
        max_load = (
            target_load if shards > self.shards else target_load * (1 + tolerance)
        )
        overloaded = {shard for shard, load in enumerate(loads) if load > max_load}

        largest_first = sorted(range(len(owners)), key=lambda slot: -slot_bytes[slot])
        for slot in largest_first:
            if (
                owners[slot] in overloaded
                and 0 < slot_bytes[slot] <= loads[owners[slot]] - target_load
            ):
                loads[owners[slot]] -= slot_bytes[slot]
                owners[slot] = _UNASSIGNED

        load_heap = sorted((load, shard) for shard, load in enumerate(loads))
        for slot in largest_first:
            if owners[slot] != _UNASSIGNED:
                continue
            if slot_bytes[slot]:
                load, owners[slot] = load_heap[0]
                heapq.heapreplace(load_heap, (load + slot_bytes[slot], owners[slot]))
            else:
                owners[slot] = slot % shards
        return SlotMap(shards, owners)

    def shard_of(self, slot: Column) -> Column:
        return _lookup_by_index(self.owners, slot).cast("int")

    def totals(self, slot_values: Sequence[int]) -> list[int]:
        """Sum per-slot values by shard."""
        totals = [0] * self.shards
        for owner, value in zip(self.owners, slot_values, strict=True):
            totals[owner] += value
        return totals


class SlotMapStore:
    """Versioned storage for one dataset's slot map. Earlier versions stay readable."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folders = FolderSeries(spark, path)

    def versions(self) -> list[int]:
        return self._folders.numbers()

    def load(self, version: int) -> SlotMap:
        return SlotMap(
            **json.loads(
                read_text(self._spark, f"{self._folders.path(version)}/slots.json")
            )
        )

    def rebalance(self, slot_bytes: Sequence[int], shards: int) -> tuple[int, SlotMap]:
        """Rebalance the latest map for new slot sizes or a new shard count. Commit a version only if it changed."""
        version = max(self.versions(), default=0)
        current = self.load(version) if version else SlotMap.blank(len(slot_bytes))
        if len(current.owners) != len(slot_bytes):
            raise ValueError(
                f"This dataset has {len(current.owners)} virtual slots, and their number is fixed"
            )
        updated = current.rebalanced(slot_bytes, shards)
        if updated != current:
            payload = json.dumps(asdict(updated))
            version = self._folders.commit(
                lambda folder: write_text(self._spark, f"{folder}/slots.json", payload)
            )
        return version, updated


def assign_shards(
    docs: DataFrame,
    shards: int = 16,
    store: SlotMapStore | None = None,
    num_slots: int = 4096,
) -> DataFrame:
    """Add ``size``, ``virtual_slot``, ``shard``, ``position`` and ``map_version``, replacing columns of those names.

    ``size`` is the text's UTF-8 length plus one separator byte; null text is treated as empty. ``position`` is a
    contiguous, zero-based index within each shard, in a deterministic shuffled order that keeps duplicates far apart.
    All rows are preserved, including duplicates and rows with a null id. Identical texts share a slot, and therefore
    a shard, unless their combined size exceeds the target shard size; those are distributed row by row, even if they
    share an id. If ``store`` is omitted, a new map is written to the shared scratch directory.
    """
    if not 0 < shards <= num_slots:
        raise ValueError(
            "There must be at least one shard, and no more shards than virtual slots"
        )
    spark = docs.sparkSession
    hashed_df = docs.select(
        F.struct("*").alias("row"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        F.xxhash64("doc_id").alias("id_hash"),
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
    )
    sizes_df = materialize(hashed_df.drop("row"), "record-sizes")
    total_rows, total_bytes = sizes_df.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()

    # Number each shard's rows in parallel sub-partitions (lanes), then offset by the row counts of preceding lanes.
    num_lanes = math.isqrt(total_rows // shards) + 1
    oversized_hashes, duplicate_hashes = _find_skewed_texts(
        sizes_df, total_bytes / shards, max(total_rows / num_slots, num_lanes)
    )
    if duplicate_hashes:
        hashed_df = _salt_duplicate_ids(
            hashed_df, F.col("text_hash").isin(duplicate_hashes)
        )
        sizes_df = materialize(hashed_df.drop("row"), "record-sizes")
    slot_key = F.when(
        F.col("text_hash").isin(oversized_hashes), F.col("id_hash")
    ).otherwise(F.col("text_hash"))
    slot = F.pmod(slot_key, num_slots).cast("int")
    slot_bytes = [0] * num_slots
    slot_rows = [0] * num_slots
    for slot_id, size, count in (
        sizes_df.groupBy(slot).agg(F.sum("size"), F.count("*")).collect()
    ):
        slot_bytes[slot_id], slot_rows[slot_id] = size, count
    store = store or SlotMapStore(spark, scratch_path(spark, "slot-maps"))
    version, slot_map = store.rebalance(slot_bytes, shards)

    assignment_cols = {
        "virtual_slot": slot,
        "shard": slot_map.shard_of(slot),
        "lane": F.pmod(F.xxhash64(*_RECORD_KEY), num_lanes),
    }
    offsets_df = sizes_df.withColumns(assignment_cols).groupBy("shard", "lane").count()
    offsets_df = offsets_df.select(
        "shard", "lane", sum_preceding("count", ["shard"], ["lane"]).alias("lane_start")
    )
    index_in_lane = (
        F.row_number().over(Window.partitionBy("shard", "lane").orderBy(*_RECORD_KEY))
        - 1
    )
    assigned_df = (
        hashed_df.withColumns(assignment_cols)
        .withColumn("in_lane", index_in_lane)
        .join(offsets_df, ["shard", "lane"])
    )
    position = _permute_position(
        F.col("lane_start") + F.col("in_lane"),
        F.col("shard"),
        slot_map.totals(slot_rows),
    )
    assigned_df = assigned_df.withColumns(
        {"position": position, "map_version": F.lit(version)}
    )
    return flatten_row_struct(
        assigned_df, "size", "virtual_slot", "shard", "position", "map_version"
    )


def _lookup_by_index(values: Sequence[int], index: Column) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<long>")[index]


def _permute_position(
    position: Column, shard: Column, shard_rows: Sequence[int]
) -> Column:
    """Permute positions within a shard so that adjacent rows end up far apart, without moving any data.

    A stride coprime with the row count visits every position exactly once. Choosing it near the golden section
    of the row count spreads any run of consecutive rows evenly.
    """

    def find_coprime_stride(num_rows: int) -> int:
        return next(
            step
            for step in itertools.count(round(num_rows * _GOLDEN_SECTION))
            if math.gcd(step, num_rows) == 1
        )

    strides = [find_coprime_stride(num_rows) for num_rows in shard_rows]
    return (
        position.cast("decimal(19,0)")
        * _lookup_by_index(strides, shard)
        % _lookup_by_index(shard_rows, shard)
    ).cast("long")


def _find_skewed_texts(
    sizes_df: DataFrame, max_shard_bytes: float, max_lane_rows: float
) -> tuple[list[int], list[int]]:
    """Return the hashes of texts whose copies exceed a shard's size, and of texts whose duplicates need salting.

    Duplicates need salting if their text exceeds the shard size, or the lane row limit under a single id. The length
    of each list is bounded by the number of shards plus the number of slots.
    """
    record_stats_df = sizes_df.groupBy(*_RECORD_KEY).agg(
        F.sum("size").alias("bytes"), F.count("*").alias("repeats")
    )
    is_oversized = (F.sum("bytes") > max_shard_bytes).alias("oversized")
    text_stats_df = record_stats_df.groupBy("text_hash").agg(
        is_oversized, F.max("repeats").alias("repeats")
    )
    skewed = text_stats_df.filter(
        F.col("oversized") | (F.col("repeats") > max_lane_rows)
    ).collect()
    return [row.text_hash for row in skewed if row.oversized], [
        row.text_hash for row in skewed if row.repeats > 1
    ]


def _salt_duplicate_ids(df: DataFrame, condition: Column) -> DataFrame:
    """Salt ``id_hash`` for rows that match ``condition`` and duplicate another row's id and text."""
    id_hash = F.when(F.col("repeat") > 1, F.xxhash64("id_hash", "repeat")).otherwise(
        F.col("id_hash")
    )
    return (
        with_occurrence_numbers(df, _RECORD_KEY, condition)
        .withColumn("id_hash", id_hash)
        .drop("repeat")
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new directory, partitioned by shard. File name order follows position."""
    assigned_df.orderBy("shard", "position").write.partitionBy("shard").parquet(path)
