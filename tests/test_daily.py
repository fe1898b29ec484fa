import datetime as dt

import pytest

from aerolag import layouts
from aerolag.jobs import daily
from aerolag.sources.tables import AppendLog
from tests.support import (
    instant,
    physical_plan,
    make_queued_requests,
    collect_sorted_rows,
    collect_column,
)


@pytest.fixture
def queue(spark):
    return make_queued_requests(
        spark,
        [
            {"requested_at": instant("2024-12-19T23:59:59.999999"), "dep_delay": -10.0},
            {
                "requested_at": instant("2024-12-20T00:00"),
                "dep_delay": 120.0,
                "carrier": "unseen",
                "day_of_week": 99,
            },
            {"requested_at": instant("2024-12-20T08:00"), "dep_delay": float("nan")},
            {"requested_at": instant("2024-12-20T09:00"), "flight_date": None},
            {"requested_at": instant("2024-12-21T00:00")},
        ],
    )


def collected_ids(workspace):
    return sorted(
        collect_column(daily.result_collection(workspace).read(), "source_id")
    )


def test_fetches_only_requested_days(workspace, queue):
    daily.fetch_days(
        workspace, queue, ["2024-12-19T18:30:00Z", "2024-12-21", "2024-12-25"]
    )
    assert sorted(
        collect_column(daily.request_folders(workspace).read(), "source_id")
    ) == [1, 5]


def test_scoring_preserves_request_columns_and_quarantines_unscorable_rows(
    trained_workspace, queue
):
    daily.fetch_days(trained_workspace, queue, ["2024-12-19", "2024-12-20"])
    daily.score_days(trained_workspace, ["2024-12-20"])
    results_df = daily.result_folders(trained_workspace).read()
    assert collect_sorted_rows(
        results_df, *layouts.QUEUED_REQUEST.columns
    ) == collect_sorted_rows(queue.filter("source_id = 2"))
    assert collect_sorted_rows(results_df, "route", "prediction") == [("QAV-ZEK", 3.0)]
    unscorable_df = daily.unscorable_folders(trained_workspace).read()
    assert collect_sorted_rows(unscorable_df, "source_id", "reason") == [
        (3, "missing_input"),
        (4, "bad_date"),
    ]


def test_scoring_requires_saved_model(workspace):
    with pytest.raises(FileNotFoundError):
        daily.score_days(workspace, ["2024-12-20"])


def test_load_appends_only_requested_days(trained_workspace, queue):
    days = ["2024-12-19", "2024-12-20", "2024-12-21"]
    daily.fetch_days(trained_workspace, queue, days)
    daily.score_days(trained_workspace, days)
    daily.load_daily_results(trained_workspace, days[:2])
    daily.load_daily_results(trained_workspace, [days[1], "2024-12-25"])
    assert collected_ids(trained_workspace) == [1, 2, 2]


def test_interrupted_backfill_resumes_without_duplicates(
    trained_workspace, queue, monkeypatch
):
    def fail_append(*_):
        raise OSError("stopped before the day was marked finished")

    assert daily.backfill(trained_workspace, queue, last_day="2024-12-19") == [
        dt.date(2024, 12, 19)
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AppendLog, "append", fail_append)
        daily.backfill(trained_workspace, queue, days_per_pass=1)
    assert collected_ids(trained_workspace) == [1, 2]

    assert daily.backfill(trained_workspace, queue) == [
        dt.date(2024, 12, 20),
        dt.date(2024, 12, 21),
    ]
    assert daily.backfill(trained_workspace, queue) == []
    assert collected_ids(trained_workspace) == [1, 2, 5]


def test_backfill_reprocesses_day_with_late_arriving_request(
    spark, trained_workspace, queue
):
    daily.backfill(trained_workspace, queue)
    late_df = make_queued_requests(
        spark, [{"source_id": 6, "requested_at": instant("2024-12-20T23:00")}]
    )
    assert daily.backfill(trained_workspace, queue.union(late_df)) == [
        dt.date(2024, 12, 20)
    ]
    assert collected_ids(trained_workspace) == [1, 2, 5, 6]

    results_df = daily.get_results_for_day(
        daily.result_collection(trained_workspace), "2024-12-20T08:15:00Z"
    )
    assert sorted(collect_column(results_df, "source_id")) == [2, 6] and all(
        collect_column(results_df, "delay_label")
    )
    assert "PartitionFilters: [isnotnull(result_day" in physical_plan(results_df)
