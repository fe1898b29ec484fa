import bz2
import json
import math
from collections import Counter
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from aerolag import layouts
from aerolag.jobs import features
from aerolag.operators.features import class_distribution, null_profile, sample_rows
from aerolag.plans.features import extract_features_sampled
from aerolag.plans.features_sql import ALL_FEATURES
from aerolag.sources.inputs import read_input
from tests.support import make_flights, make_lines, collect_sorted_rows, sql_rows, table

SORT_FIELDS = (
    "DayOfYear",
    "Carrier",
    "Origin",
    "Dest",
    "FlightNum",
    "CRSDepTime",
    "CRSArrTime",
)


def assert_ten_percent_sample(sampled_count, eligible_count):
    assert (
        abs(sampled_count - eligible_count / 10)
        <= 5 * math.sqrt(eligible_count * 0.1 * 0.9) + 1
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_samples_ten_percent_per_carrier_and_duplicate_group(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = extract_features_sampled(spark, data_dir)
    sample = collect_sorted_rows(result)
    eligible = sql_rows(data_dir, ALL_FEATURES)
    assert not Counter(sample) - Counter(eligible)
    assert_ten_percent_sample(len(sample), len(eligible))
    for column_index in map(result.columns.index, ["carrier", "flight_id"]):
        sampled_counts = Counter(row[column_index] for row in sample)
        for value, count in Counter(row[column_index] for row in eligible).items():
            assert_ten_percent_sample(sampled_counts[value], count)


def test_sample_depends_on_seed_but_not_partitioning(spark, configure, odd_dir):
    def collect_sample(seed):
        return collect_sorted_rows(
            features.extract_features(read_input(spark, odd_dir, "flights"), seed=seed)
        )

    baseline = collect_sample(27)
    configure(
        {"spark.sql.files.minPartitionNum": 1, "spark.sql.files.openCostInBytes": 0}
    )
    assert collect_sample(27) == baseline != collect_sample(28)


def test_extract_features_accepts_non_parquet_input(spark):
    flights_df = make_flights(spark, [{"dep_delay": 1.0, "arr_delay": 2.0}] * 2_000)
    sample = collect_sorted_rows(features.extract_features(flights_df))
    assert_ten_percent_sample(len(sample), 2_000)
    assert (
        collect_sorted_rows(features.extract_features(flights_df.repartition(3)))
        == sample
    )


def test_sampling_without_a_key(spark):
    assert_ten_percent_sample(
        sample_rows(spark.range(10_000), 0.1, seed=27).count(), 10_000
    )
    with pytest.raises(ValueError, match="fraction"):
        sample_rows(spark.range(1), 10, seed=27)


@pytest.mark.parametrize("single_file", [False, True])
def test_export_is_sorted_compressed_and_overwritten(
    spark, workspace, odd_dir, configure, single_file
):
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k"})
    flights_df = read_input(spark, odd_dir, "flights")
    features.build_features(workspace, flights_df)
    features_df = features.build_features(
        workspace, flights_df, fraction=1.0, single_file=single_file
    )

    part_files = sorted(
        Path(features.feature_export_path(workspace)).glob("part-*.bz2")
    )
    records = [
        json.loads(line)
        for part in part_files
        for line in bz2.decompress(part.read_bytes()).splitlines()
    ]
    sort_keys = [
        [(name in record, record.get(name)) for name in SORT_FIELDS]
        for record in records
    ]
    assert (len(part_files) == 1) == single_file
    assert sort_keys == sorted(sort_keys)
    assert {name for record in records for name in record} == {
        field.name for field in layouts.FEATURES.fields
    }
    assert collect_sorted_rows(
        features.read_feature_export(workspace)
    ) == collect_sorted_rows(features_df.drop("flight_id"))


def test_small_export_writes_one_file_and_avoids_rescan(spark, workspace, small_dir):
    features_df = features.build_features(
        workspace, read_input(spark, small_dir, "flights").repartition(16)
    )
    assert len(list(Path(features.feature_export_path(workspace)).glob("part-*"))) == 1
    assert features_df.inputFiles() == []


def test_import_features_is_idempotent(spark, workspace, small_dir):
    exported = collect_sorted_rows(
        features.build_features(
            workspace, read_input(spark, small_dir, "flights")
        ).drop("flight_id")
    )
    for _ in range(2):
        report = features.import_features(
            workspace, features.feature_export_path(workspace)
        )
    assert report.file_rows == report.table_rows == len(exported)
    assert collect_sorted_rows(spark.table(report.table)) == exported


def test_missing_or_corrupt_file_leaves_table_unchanged(spark, workspace, tmp_path):
    # Synthetic input file with a blank line and a truncated record.
    path = features.land_feature_file(
        workspace, make_lines(spark, ['{"Carrier": "Q7"}', " \t", '{"Carrier": "Q'])
    )
    report = features.import_features(workspace, path)
    with pytest.raises(AnalysisException):
        features.import_features(workspace, workspace.path("missing"))
    # Deliberately corrupt a compressed file by overwriting bytes in the middle.
    compressed = bz2.compress(
        "".join(f'{{"DayOfYear": {number}}}\n' for number in range(50_000)).encode()
    )
    (tmp_path / "corrupt.bz2").write_bytes(
        compressed[:20] + bytes(200) + compressed[220:]
    )
    with pytest.raises(Py4JJavaError):
        features.import_features(workspace, str(tmp_path / "corrupt.bz2"))
    assert collect_sorted_rows(spark.table(report.table), "carrier") == [
        ("Q7",),
        (None,),
    ]


def test_nan_and_empty_string_are_not_counted_as_null(spark):
    df = table(
        spark, "arr_delay double, carrier string", [(float("nan"), ""), (1.0, None)]
    )
    assert collect_sorted_rows(null_profile(df)) == [("carrier", 1, 2)]
    assert collect_sorted_rows(class_distribution(df), "delay_class", "row_share") == [
        (2.0, 0.5),
        (None, 0.5),
    ]
