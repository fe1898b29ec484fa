import datetime as dt
from pathlib import Path
from types import SimpleNamespace

import pytest

from aerolag import Workspace, layouts
from aerolag.session import get_shared_dir, ensure_parallelism
from aerolag.sources.catalog import replace_table
from aerolag.sources.files import FolderSeries
from aerolag.sources.inputs import read_input
from aerolag.sources.jsonl import DailyJsonlStore, read_numbered_lines, write_jsonl
from aerolag.sources.tables import AppendLog, Collection, KeyedTable
from aerolag.sources.topics import KafkaTopic, from_kafka_records, to_kafka_records
from tests.support import (
    instant,
    physical_plan,
    make_queued_requests,
    collect_sorted_rows,
    table,
    collect_column,
)

SCHEMA = "key string, version int, note string"
FRIDAY = dt.date(2024, 12, 20)
SATURDAY = dt.date(2024, 12, 21)


def test_input_table_can_be_queried_as_view(spark, small_dir):
    airlines_df = read_input(spark, small_dir, "airlines", view="airline_view")
    assert (
        spark.sql("SELECT count(*) FROM airline_view").first()[0] == airlines_df.count()
    )


def test_scratch_workspaces_have_unique_paths_under_shared_dir(spark):
    first = Workspace.scratch(spark)
    second = Workspace.scratch(spark)
    assert first.base_path != second.base_path
    assert first.base_path.startswith(get_shared_dir(spark))


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_ensure_parallelism_skips_shuffle_with_enough_partitions(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert ensure_parallelism(df) is df


def test_failed_write_is_not_committed_and_can_be_retried(spark, tmp_path):
    def fail_mid_write(path):
        Path(path).mkdir(parents=True)
        raise OSError("stopped")

    versioned_dir = FolderSeries(spark, str(tmp_path / "series"))
    with pytest.raises(OSError):
        versioned_dir.commit(fail_mid_write)
    assert versioned_dir.numbers() == []
    assert (
        [versioned_dir.commit(lambda path: None) for _ in range(2)]
        == versioned_dir.numbers()
        == [1, 2]
    )


def test_append_log_is_idempotent_on_batch_replay(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path / "log"), SCHEMA)
    assert collect_sorted_rows(log.read()) == []
    for batch_id in (0, 0, 1):
        log.append(table(spark, SCHEMA, [("a", batch_id, None)]), batch_id)
    assert collect_sorted_rows(log.read()) == [("a", 0, None), ("a", 1, None)]


@pytest.mark.parametrize(
    ("version", "winner"), [("version", ("a", 9, None)), (None, ("a", 1, "late"))]
)
def test_keyed_table_keeps_one_row_per_key_across_compaction(
    spark, tmp_path, version, winner
):
    keyed_table = KeyedTable(spark, str(tmp_path / "keyed"), SCHEMA, ["key"], version)
    assert collect_sorted_rows(keyed_table.read()) == []
    keyed_table.upsert(table(spark, SCHEMA, [("a", 5, "first"), ("b", 1, "kept")]))
    keyed_table.upsert(table(spark, SCHEMA, [("a", 9, None)]))
    keyed_table.compact()
    assert "Exchange" not in physical_plan(keyed_table.read())
    keyed_table.upsert(table(spark, SCHEMA, [("a", 1, "late")]))
    assert collect_sorted_rows(keyed_table.read()) == [winner, ("b", 1, "kept")]
    assert collect_sorted_rows(keyed_table.fetch(key="a")) == collect_sorted_rows(
        keyed_table.fetch_all(table(spark, "key string", [("a",), ("z",)]))
    )
    assert "EqualTo(key,a)" in physical_plan(keyed_table.fetch(key="a"))


def test_keyed_table_ignores_replayed_batch_after_auto_compaction(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path / "keyed"), SCHEMA, ["key"], max_batches=2
    )
    for batch_id, key in [(0, "a"), (1, "b"), (2, "a"), (2, "replayed")]:
        keyed_table.upsert(table(spark, SCHEMA, [(key, batch_id, None)]), batch_id)
    assert collect_sorted_rows(keyed_table.read()) == [("a", 2, None), ("b", 1, None)]
    assert "Exchange" not in physical_plan(keyed_table.read())


def test_auto_compaction_limits_read_amplification_without_rewriting_old_segments(
    spark, tmp_path
):
    keyed_table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], "version", max_batches=1, buckets=4
    )
    for batch_id in range(15):
        keyed_table.upsert(
            table(
                spark,
                SCHEMA,
                [(f"key{batch_id}", batch_id, None), ("hot", batch_id % 6, None)],
            ),
            batch_id,
        )
    expected = {(f"key{batch_id}", batch_id, None) for batch_id in range(15)} | {
        ("hot", 5, None)
    }
    assert set(
        collect_sorted_rows(keyed_table.read())
    ) == expected and collect_sorted_rows(keyed_table.fetch(key="hot")) == [
        ("hot", 5, None)
    ]
    assert {
        int(path.split(f"{tmp_path}/")[1][:8])
        for path in keyed_table.read().inputFiles()
    } == {4, 6, 7}
    assert (
        physical_plan(keyed_table.fetch(key="hot")).count(
            "PartitionFilters: [isnotnull(_bucket"
        )
        == 3
    )
    keyed_table.compact()
    assert (
        keyed_table.revision() == (8, 14)
        and set(collect_sorted_rows(keyed_table.read())) == expected
    )


@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_export_does_not_overwrite_unmanaged_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    routes_df = table(spark, layouts.DISTANCE.schema, [])
    with pytest.raises(FileExistsError):
        write_jsonl(
            routes_df,
            str(tmp_path / target),
            layouts.DISTANCE,
            order=["distance"],
            single_file=True,
        )
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_unkeyed_table_keeps_duplicate_rows(spark, tmp_path, file_format):
    unkeyed_table = Collection(
        spark, str(tmp_path / "collection"), SCHEMA, format=file_format
    )
    assert collect_sorted_rows(unkeyed_table.read()) == []
    for _ in range(2):
        unkeyed_table.append(table(spark, SCHEMA, [("a", 1, None)]))
    assert collect_sorted_rows(unkeyed_table.read()) == [("a", 1, None)] * 2


def test_replace_table_overwrites_data_and_schema(spark, workspace):
    replace_table(workspace, "numbers", spark.range(5))
    assert collect_sorted_rows(
        spark.table(replace_table(workspace, "numbers", spark.range(2)))
    ) == [(0,), (1,)]
    assert spark.table(
        replace_table(workspace, "numbers", spark.range(1).toDF("renamed"))
    ).columns == ["renamed"]


def test_daily_store_round_trips_edge_case_values(spark, tmp_path):
    store = DailyJsonlStore(spark, str(tmp_path / "days"), layouts.QUEUED_REQUEST)
    end_of_day = {"requested_at": instant("2024-12-20T23:59:59.999999")}
    edge_cases = [
        {"dep_delay": float("nan"), "carrier": ""},
        {"distance": float("-inf"), "dest": None, "origin": " \n"},
    ]
    requests_df = make_queued_requests(
        spark, [{**end_of_day, **row} for row in edge_cases]
    )
    store.replace(requests_df, [FRIDAY])
    assert collect_sorted_rows(store.read([FRIDAY]).drop("day")) == collect_sorted_rows(
        requests_df
    )


def test_replace_with_empty_input_clears_only_target_partition(spark, tmp_path):
    store = DailyJsonlStore(spark, str(tmp_path / "days"), layouts.QUEUED_REQUEST)
    requests_df = make_queued_requests(
        spark, [{"requested_at": instant(f"{day}T12:00")} for day in (FRIDAY, SATURDAY)]
    )
    for _ in range(2):
        store.replace(requests_df, [FRIDAY, SATURDAY])
    store.replace(requests_df.limit(0), [FRIDAY])
    assert collect_sorted_rows(store.read(), "source_id", "day") == [(2, SATURDAY)]
    assert collect_sorted_rows(store.read([FRIDAY, dt.date(2020, 1, 1)])) == []


def test_files_per_day_do_not_grow_with_input_partitions(spark, tmp_path):
    requests_df = make_queued_requests(
        spark,
        [{"requested_at": instant(f"{day}T12:00")} for day in (FRIDAY, SATURDAY) * 50],
    ).repartition(16)
    DailyJsonlStore(spark, str(tmp_path / "days"), layouts.QUEUED_REQUEST).replace(
        requests_df, [FRIDAY, SATURDAY]
    )
    Collection(
        spark,
        str(tmp_path / "collection"),
        layouts.QUEUED_REQUEST.schema,
        ["flight_date"],
    ).append(requests_df)
    assert [
        len(list(tmp_path.glob(f"{name}/*/part-*"))) for name in ("days", "collection")
    ] == [2, 1]


def test_lines_are_numbered_across_splits_and_files(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": 300})
    (tmp_path / "a.txt").write_text("".join(f"{number}\n" for number in range(1, 201)))
    (tmp_path / "b.txt").write_text(
        "".join(f"{number}\n" for number in range(201, 601))
    )
    lines_df = read_numbered_lines(spark, str(tmp_path))
    assert sorted(collect_sorted_rows(lines_df)) == [
        (number, str(number)) for number in range(1, 601)
    ]


def test_kafka_record_conversion_round_trips(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records = [
        (b"id", b"{}", "t", *partition_offset, instant("2024-12-20"))
        for partition_offset in [(0, 7), (1, 7), (0, 8)]
    ]
    messages_df = from_kafka_records(table(spark, schema, records))
    assert collect_column(messages_df, "msg_id") == sorted(
        set(collect_column(messages_df, "msg_id"))
    )
    assert (
        collect_sorted_rows(messages_df, "broker_ts", "payload")
        == [(instant("2024-12-20"), b"{}")] * 3
    )
    assert (
        collect_sorted_rows(to_kafka_records(messages_df), "key", "value")
        == [(b"id", b"{}")] * 3
    )


def test_new_kafka_subscriber_reads_backlog_in_bounded_batches(spark):
    options = KafkaTopic(
        spark, "broker.invalid:9092", "requests", max_batch_messages=500
    ).read_options()
    assert (options["startingOffsets"], options["maxOffsetsPerTrigger"]) == (
        "earliest",
        "500",
    )
    assert (
        KafkaTopic(spark, "", "", {"startingOffsets": "latest"}).read_options()[
            "startingOffsets"
        ]
        == "latest"
    )
