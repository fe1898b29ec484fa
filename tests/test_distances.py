"""The invalid distance lines in these tests are synthetic test data."""

import json
from pathlib import Path

import pytest

from aerolag.jobs import distances
from tests.support import distance_lines, make_flights, make_lines, collect_sorted_rows

DISTANCE_FILE_LINES = [
    '{"Origin": "A", "Dest": "B", "Distance": 100}',
    "  ",
    '{"Origin": "A", "Dest": "B", "Distance": "110.5", "Note": "revised"}',
    '{"Origin": "A", "Dest": "B", "Distance": "far"}',
    '{"origin": "A", "Dest": "C", "Distance": 1}',
    '{"Origin": "A", "Dest": "',
]


def make_route_flights(spark, *routes):
    return make_flights(
        spark,
        [
            {"origin": origin, "dest": dest, "distance": miles}
            for origin, dest, miles in routes
        ],
    )


def test_load_keeps_last_valid_line_per_route_and_quarantines_invalid_lines(
    spark, workspace
):
    assert (
        distances.load_distances(workspace, make_lines(spark, DISTANCE_FILE_LINES)) == 2
    )
    quarantined = collect_sorted_rows(
        distances.distance_quarantine(workspace).read(), "line_no", "reason"
    )
    assert quarantined == [(4, "bad_distance"), (5, "no_route"), (6, "malformed")]
    distances.load_distances(workspace, make_lines(spark, DISTANCE_FILE_LINES))
    assert collect_sorted_rows(distances.distance_table(workspace).read()) == [
        ("A", "B", 110.5)
    ]


def test_strict_load_writes_nothing_from_invalid_file(spark, workspace):
    with pytest.raises(ValueError, match="Line 4"):
        distances.load_distances(
            workspace, make_lines(spark, DISTANCE_FILE_LINES), strict=True
        )
    assert collect_sorted_rows(distances.distance_table(workspace).read()) == []
    assert (
        distances.load_distances(
            workspace, make_lines(spark, DISTANCE_FILE_LINES[:3]), strict=True
        )
        == 2
    )


def test_export_writes_single_file_sorted_by_ascending_distance(spark, workspace):
    distances.export_distances(workspace, make_route_flights(spark, ("X", "Y", 1.0)))
    distances.export_distances(
        workspace,
        make_route_flights(spark, ("A", "B", 9.0), ("A", "B", 10.0), ("B", "A", 3.0)),
    )
    (part_file,) = Path(distances.distance_export_path(workspace)).glob("part-*")
    assert [json.loads(line) for line in part_file.read_text().splitlines()] == [
        {"Origin": "B", "Dest": "A", "Distance": 3.0},
        {"Origin": "A", "Dest": "B", "Distance": 9.5},
    ]


def test_refresh_upserts_without_deleting_and_is_idempotent(spark, workspace):
    distances.load_distances(
        workspace, distance_lines(spark, ("A", "B", 5), ("A", "C", 7))
    )
    flights_df = make_route_flights(
        spark, ("A", "B", 5.0), ("A", "C", None), ("B", "A", 6.0), (None, "A", 1.0)
    )
    assert collect_sorted_rows(distances.refresh_distances(workspace, flights_df)) == [
        ("A", "B", 5.0, 5.0, "updated"),
        ("A", "C", 7.0, 7.0, "kept"),
        ("B", "A", 6.0, None, "inserted"),
    ]
    distances.refresh_distances(workspace, flights_df)
    assert collect_sorted_rows(distances.distance_table(workspace).read()) == [
        ("A", "B", 5.0),
        ("A", "C", 7.0),
        ("B", "A", 6.0),
    ]
