import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aerolag.operators import ranking
from aerolag.operators.joins import left_join_lookup, estimate_table_bytes
from aerolag.operators.keys import first_per_key, latest_per_key, nulls_last
from aerolag.session import MAX_GROUP_ROWS_KEY
from tests.support import physical_plan, collect_sorted_rows, table

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}
WINDOW_GROUP_LIMIT_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    values = defaultdict(
        list, hot=[7] * 300 + [rng.randrange(-500, 500) for _ in range(400)]
    )
    for _ in range(300):
        values[rng.choice(["warm", "warm", "warm", None, *"abcdefgh"])].append(
            rng.randrange(40)
        )
    return values


def make_grouped_rows(spark, groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return table(spark, "name string, value int", rows).repartition(5)


@pytest.mark.parametrize("max_group_rows", [10_000, 50, 0])
def test_row_numbers_match_python_sort(spark, configure, groups, max_group_rows):
    configure({MAX_GROUP_ROWS_KEY: max_group_rows, **NO_COALESCE_CONF})
    ranked_df = ranking.with_row_numbers(
        make_grouped_rows(spark, groups), ["name"], [F.desc("value")]
    )
    expected = [
        (name, value, position, len(values))
        for name, values in groups.items()
        for position, value in enumerate(sorted(values, reverse=True), 1)
    ]
    assert sorted(
        collect_sorted_rows(ranked_df, "name", "value", "position", "group_size"),
        key=repr,
    ) == sorted(expected, key=repr)


@pytest.mark.parametrize("top_rows", [1_000, 2])
def test_first_positions_returns_top_n_per_group(spark, configure, groups, top_rows):
    configure({WINDOW_GROUP_LIMIT_KEY: top_rows, MAX_GROUP_ROWS_KEY: 50})
    top_df = ranking.first_positions(
        make_grouped_rows(spark, groups), ["name"], ["value"], 3
    )
    expected = {
        (name, v, n)
        for name, values in groups.items()
        for n, v in enumerate(sorted(values)[:3], 1)
    }
    assert set(collect_sorted_rows(top_df)) == expected


@pytest.mark.parametrize(
    ("start", "ids"), [(-4, [0, 1, 2]), (10, [10, 11, 12]), (1_998, [1_998, 1_999])]
)
def test_paginate_handles_small_and_large_offsets(spark, configure, start, ids):
    configure(NO_COALESCE_CONF)
    page_df = ranking.paginate(spark.range(2_000).repartition(4), ["id"], start, 3)
    assert [tuple(row) for row in page_df.collect()] == [
        (row_id + 1, 2_000, row_id) for row_id in ids
    ]


@pytest.mark.parametrize("hits", [0, 5])
def test_empty_page_includes_total_hits(spark, hits):
    assert collect_sorted_rows(ranking.paginate(spark.range(hits), ["id"], 5, 3)) == [
        (None, hits, None)
    ]


@pytest.mark.parametrize("block_width", [None, 16])
def test_exact_percentiles_use_nearest_rank(spark, groups, block_width):
    histogram_df = (
        make_grouped_rows(spark, groups).dropna().groupBy("name", "value").count()
    )
    percentiles_df = ranking.exact_percentiles(
        histogram_df, ["name"], "value", {"p7": 7, "p50": 50, "p100": 100}, block_width
    )
    assert set(collect_sorted_rows(percentiles_df)) == {
        (
            name,
            len(values),
            *(
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in (7, 50, 100)
            ),
        )
        for name, values in groups.items()
        if name
    }


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    df = table(
        spark,
        "key string, version int, note string",
        [("a", 1, "old"), ("a", 2, None), (None, 1, "x")],
    )
    assert collect_sorted_rows(latest_per_key(df, ["key"], "version")) == [
        ("a", 2, None),
        (None, 1, "x"),
    ]


def test_first_per_key_with_nulls_last_prefers_non_null_values(spark):
    df = table(spark, "key string, note string", [("a", None), ("a", "z"), ("b", None)])
    assert collect_sorted_rows(
        first_per_key(df, ["key"], nulls_last(F.col("note")))
    ) == [("a", "z"), ("b", None)]


def test_table_size_estimate_includes_nested_values(spark):
    schema = "detail struct<inner: struct<note: string>, readings: array<int>>"
    null_bytes, populated_bytes = (
        estimate_table_bytes(table(spark, schema, [(detail,)]))
        for detail in (None, (("x" * 5_000,), [1] * 100))
    )
    assert populated_bytes - null_bytes >= 5_000 + 100 * 4


def make_skewed_join(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 999) AS key"
    )
    return left_join_lookup(
        skewed_df, spark.range(900).groupBy(F.col("id").alias("key")).count(), ["key"]
    )


def test_small_lookup_table_is_broadcast(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert "BroadcastHashJoin" in physical_plan(make_skewed_join(spark))


def test_large_lookup_table_uses_adaptive_skew_join(spark, configure, as_if_huge):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    joined_df = make_skewed_join(spark)
    rows = joined_df.collect()
    assert len(rows) == 60_000
    assert all(row["count"] == (1 if row.key < 900 else None) for row in rows)
    assert "skew=true" in physical_plan(joined_df)
    assert "Broadcast" not in physical_plan(joined_df)
