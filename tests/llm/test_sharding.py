import itertools
import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aerolag.llm import queries
from aerolag.llm.sharding import SlotMap, SlotMapStore, assign_shards, write_shards
from aerolag.sources.inputs import read_input
from tests.llm.corpora import make_edge_case_corpus, random_text, table


def get_shard_sizes(shards, sizes):
    totals = Counter()
    for shard, size in zip(shards, sizes):
        totals[shard] += size
    return totals


def assert_contiguous_positions(shard_positions):
    counts = Counter(shard for shard, _ in shard_positions)
    assert sorted(shard_positions) == [
        (shard, position)
        for shard in sorted(counts)
        for position in range(counts[shard])
    ]


def test_documents_are_balanced_across_sixteen_shards(spark, data_dir):
    texts = dict(
        read_input(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    rows = queries.shard_assignment(spark, data_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    totals = get_shard_sizes((row.shard for row in rows), (row.size for row in rows))
    assert sorted(totals) == list(range(16)) and max(totals.values()) < 1.01 * min(
        totals.values()
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert_contiguous_positions([(row.shard, row.slot) for row in rows])


def test_shards_are_balanced_with_skewed_text(spark):
    rows = assign_shards(
        table(spark, [(n, random_text(n if n % 3 else 0, 10)) for n in range(3000)]), 8
    ).collect()
    totals = get_shard_sizes((row.shard for row in rows), (row.size for row in rows))
    assert max(totals.values()) < 1.02 * min(totals.values())


def test_shards_are_balanced_and_deterministic_with_skewed_text_and_id(
    spark, as_if_huge
):
    input_rows = [(None, random_text(n if n % 3 else 0, 10), n) for n in range(3000)]
    docs = table(spark, input_rows, "doc_id long, text string, crawl int")
    rows = assign_shards(docs, 8).collect()
    totals = get_shard_sizes((row.shard for row in rows), (row.size for row in rows))
    assert max(totals.values()) < 1.02 * min(totals.values())
    assert Counter(row[:3] for row in rows) == Counter(input_rows)
    assert_contiguous_positions([(row.shard, row.position) for row in rows])
    assert set(assign_shards(docs.repartition(3), 8).collect()) == set(rows)


def test_skewed_null_rows_share_one_shard_but_span_multiple_tasks(
    spark, configure, as_if_huge
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    docs = table(
        spark, [(n, random_text(n, 10)) if n % 3 else (None, None) for n in range(3000)]
    )
    rows = assign_shards(docs, 2).withColumn("task", F.spark_partition_id()).collect()
    null_rows = [row for row in rows if row.text is None]
    assert len(null_rows) == 1000 and len({row.shard for row in null_rows}) == 1
    assert max(Counter(row.task for row in null_rows).values()) < 400
    assert_contiguous_positions([(row.shard, row.position) for row in rows])


def test_duplicate_documents_are_spaced_apart_within_one_shard(spark):
    rows = assign_shards(
        table(spark, [(n, random_text(n, 10)) for n in range(400)] * 3), 4
    ).collect()
    row_counts = Counter(row.shard for row in rows)
    for previous, current in itertools.pairwise(
        sorted(rows, key=lambda row: (row.doc_id, row.position))
    ):
        if previous.doc_id == current.doc_id:
            assert (
                previous.shard == current.shard
                and current.position - previous.position
                > row_counts[previous.shard] / 5
            )
    assert_contiguous_positions([(row.shard, row.position) for row in rows])


@pytest.mark.parametrize("shards", [15, 17, 32])
def test_resharding_minimizes_data_movement(shards):
    sizes = random.Random(0).choices(range(1000), k=4096)
    before = SlotMap.blank(4096).rebalanced(sizes, 16)
    after = before.rebalanced(sizes, shards)
    moved_size = sum(
        size for size, old, new in zip(sizes, before.owners, after.owners) if old != new
    )
    totals = get_shard_sizes(after.owners, sizes)
    assert sorted(totals) == list(range(shards)) and max(totals.values()) < 1.01 * min(
        totals.values()
    )
    assert moved_size / sum(sizes) == pytest.approx(
        abs(shards - 16) / max(shards, 16), abs=0.005
    )


def test_slot_map_version_increments_only_on_change(spark, tmp_path):
    store = SlotMapStore(spark, str(tmp_path))
    sizes = [10] * 64
    version, first = store.rebalance(sizes, 4)
    assert store.rebalance(sizes, 4) == (version, first) == (1, store.load(1))
    version, second = store.rebalance([100, *sizes[1:]], 4)
    assert (version, store.load(1), store.load(2)) == (2, first, second)
    assert {old for old, new in zip(first.owners, second.owners) if old != new} == {
        first.owners[0]
    }
    with pytest.raises(ValueError, match="fixed"):
        store.rebalance([1] * 65, 4)


def test_writes_all_edge_case_rows_in_position_order(spark, tmp_path, as_if_huge):
    write_shards(
        assign_shards(table(spark, make_edge_case_corpus()), 3),
        str(tmp_path / "shards"),
    )
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    rows = [
        row | {"shard": file.parent.name}
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    shard_positions = [(row["shard"], row["position"]) for row in rows]
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        make_edge_case_corpus()
    )
    assert shard_positions == sorted(shard_positions) and {
        row["row"] for row in rows
    } == {"extra"}
    assert_contiguous_positions(shard_positions)


def test_empty_table_returns_no_rows(spark):
    assert assign_shards(table(spark, [])).count() == 0
