"""Test streaming jobs across multiple micro-batches, failures and restarts, using synthetic messages."""

import datetime as dt
import json
import random
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from aerolag.jobs import daily
from aerolag.jobs.distances import DistanceCache, distance_table, load_distances
from aerolag.models.store import get_classifier_store
from aerolag.operators.service_health import with_on_time_flag
from aerolag.sources import files
from aerolag.sources.inputs import stream_parquet
from aerolag.sources.tables import AppendLog, Collection
from aerolag.sources.topics import FolderTopic
from aerolag.streaming.deadlines import DeadlineWatch
from aerolag.streaming.intake import FormEnricher, MessageScreen, RequestArchiver
from aerolag.streaming.responses import (
    LatestResponses,
    PredictionMix,
    ResponseTableBuilder,
)
from aerolag.streaming.scoring import FormScorer, RequestScorer
from aerolag.streaming.totals import HourlyDemand, RunningDistances
from tests.support import (
    distance_lines,
    make_flights,
    make_forms,
    instant,
    make_message,
    make_messages,
    make_request,
    collect_sorted_rows,
    table,
    collect_column,
)

FIRST_DAY = dt.date(2024, 12, 1)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to a Parquet source directory and returns a stream reading from it."""

    def append_to_source(df, name="input"):
        df.write.parquet(str(tmp_path / name), mode="append")
        return stream_parquet(spark, str(tmp_path / name))

    return append_to_source


@pytest.fixture
def failing_output(monkeypatch):
    """Provide a context manager that makes the named sink fail, before or just after it writes its batch."""

    @contextmanager
    def inject_failure(sink_name, after_writing=False):
        original_append = AppendLog.append

        def append_or_fail(log, df, batch_id=None):
            should_fail = sink_name in log.path.split("/")[-2:]
            batch_number = (
                original_append(log, df, batch_id)
                if after_writing or not should_fail
                else None
            )
            if should_fail:
                raise OSError(f"{sink_name} is down")
            return batch_number

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match=f"{sink_name} is down"
        ):
            patch.setattr(AppendLog, "append", append_or_fail)
            yield

    return inject_failure


def test_validator_routes_each_message_to_exactly_one_sink(
    spark, workspace, deliver, failing_output
):
    payloads = [
        make_request("a", Carrier="", FlightNum=12),
        None,
        "ping",
        {"probe": "alive"},
        make_request("b", FlightDate="2024-02-30", Origin=None),
        make_request("c", DepDelay="5"),
    ]
    with failing_output("rejects"):
        MessageScreen(workspace).catch_up(
            deliver(
                make_messages(spark, *(make_message(*m) for m in enumerate(payloads)))
            )
        )
    job = MessageScreen(workspace)
    job.catch_up(deliver(make_messages(spark, make_message(6, make_request("a")))))
    assert sorted(collect_column(job.passed.read(), "msg_id")) == [0, 6]
    reasons = ["malformed", "malformed", "no_id", "bad_date", "missing_input"]
    assert collect_sorted_rows(job.rejects.read(), "msg_id", "reason") == list(
        enumerate(reasons, 1)
    )


def test_enrichment_uses_refreshed_distance_table(spark, workspace, deliver):
    job = FormEnricher(workspace)
    query = job.start(deliver(make_forms(spark, [{}])), every="100 milliseconds")
    try:
        query.processAllAvailable()
        load_distances(workspace, distance_lines(spark, ("QAV", "ZEK", 592)))
        deliver(make_forms(spark, [{}], first_id=2))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.rejects.read(), "form_id", "reason") == [
        (1, "unknown_route")
    ]
    assert collect_sorted_rows(
        job.enriched.read(), "form_id", "distance", "day_of_week"
    ) == [(2, 592.0, 1)]


def test_archive_stores_late_messages_exactly_once_and_can_be_scored(
    spark, trained_workspace, deliver, failing_output
):
    job = RequestArchiver(trained_workspace)
    with failing_output("rejects"):
        job.catch_up(
            deliver(
                make_messages(
                    spark,
                    make_message(1, make_request("a")),
                    make_message(2, make_request("b", Timestamp=5)),
                )
            )
        )
    job.catch_up(
        deliver(
            make_messages(
                spark,
                make_message(3, make_request("a", DepDelay=200), seconds=5 * 86_400),
            )
        )
    )
    assert collect_sorted_rows(job.archive.read(), "source_id", "day") == [
        (1, FIRST_DAY),
        (3, FIRST_DAY),
    ]
    assert collect_sorted_rows(job.rejects.read(), "msg_id", "reason") == [
        (2, "bad_timestamp")
    ]

    daily.score_days(trained_workspace, [FIRST_DAY], source=job.archive)
    results = collect_sorted_rows(
        daily.result_folders(trained_workspace).read(), "source_id", "prediction"
    )
    assert len(results) == 2 and results[1] == (3, 3.0)


def test_scorer_recovers_from_sink_failure_and_loads_new_model(
    spark, trained_workspace, classifier, deliver, failing_output, capsys
):
    first_batch_df = make_messages(
        spark, make_message(2, make_request("a", DepDelay=200)), make_message(3, "ping")
    )
    with failing_output("table"):
        RequestScorer(trained_workspace).catch_up(deliver(first_batch_df))
    get_classifier_store(trained_workspace).publish(classifier)
    job = RequestScorer(trained_workspace, echo=True)
    second_batch_df = make_messages(
        spark,
        make_message(1, make_request("a", DepDelay=-10)),
        make_message(4, make_request("b", DepDelay=90)),
    )
    job.catch_up(deliver(second_batch_df))

    assert collect_sorted_rows(job.results.read(), "msg_id", "model_version") == [
        (1, 2),
        (2, 1),
        (4, 2),
    ]
    assert collect_sorted_rows(job.table.read(), "uuid", "dep_delay", "prediction") == [
        ("a", 200.0, 3.0),
        ("b", 90.0, 3.0),
    ]
    assert collect_sorted_rows(job.rejects.read()) == [(3, "malformed", "ping")]
    published = collect_sorted_rows(
        job.responses.read(), "msg_id", "msg_key", "payload"
    )
    assert [row[:2] for row in published] == [(1, b"a"), (2, b"a"), (4, b"b")]
    expected_response = make_request(
        "b",
        DepDelay=90,
        Timestamp="2024-12-01T10:00:00.123456Z",
        Route="QAV-ZEK",
        Prediction=3,
    )
    assert json.loads(published[-1][2]) == expected_response
    assert "Batch 1: 2 scored requests" in capsys.readouterr().out

    rebuild_job = ResponseTableBuilder(trained_workspace)
    rebuild_job.catch_up(job.responses.subscribe())
    assert collect_sorted_rows(rebuild_job.table.read()) == collect_sorted_rows(
        job.table.read()
    )


def test_response_table_can_be_mirrored(spark, trained_workspace, deliver):
    mirror = Collection(
        spark,
        trained_workspace.path("mirror"),
        "uuid string, prediction double",
        format="json",
    )
    requests_df = make_messages(
        spark,
        make_message(1, make_request("a", DepDelay=-10)),
        make_message(2, make_request("a", DepDelay=200)),
    )
    RequestScorer(trained_workspace, mirror=mirror).catch_up(deliver(requests_df))
    assert collect_sorted_rows(mirror.read()) == [("a", 3.0)]


def test_form_scorer_sinks_are_consistent_after_restart(
    spark, trained_workspace, deliver, failing_output
):
    load_distances(trained_workspace, distance_lines(spark, ("QAV", "ZEK", 592)))
    forms_df = make_forms(
        spark, [{}, {}, {"dest": "NEW"}, {"flight_date": ""}, {"dep_delay": "soon"}]
    )
    with failing_output("results"):
        FormScorer(trained_workspace).catch_up(deliver(forms_df))
    load_distances(trained_workspace, distance_lines(spark, ("QAV", "NEW", 100)))
    job = FormScorer(trained_workspace)
    job.catch_up(deliver(make_forms(spark, [{"dest": "NEW"}], first_id=6)))

    statuses = ["OK", "OK", "unknown_route", "bad_date", "missing_input", "OK"]
    assert collect_sorted_rows(job.outcomes(), "form_id", "status") == list(
        enumerate(statuses, 1)
    )
    assert sorted(collect_column(job.rejects.read(), "form_id")) == [3, 4, 5]
    ids = collect_sorted_rows(job.outcomes().where("status = 'OK'"), "form_id", "uuid")
    assert len({request_id for _, request_id in ids}) == 3
    assert (
        collect_sorted_rows(
            job.record.read().where("reason IS NULL"), "form_id", "uuid"
        )
        == ids
    )
    assert collect_sorted_rows(job.table.read(), "position", "uuid") == ids
    assert (
        collect_sorted_rows(
            job.responses.read(), "msg_id", F.col("msg_key").cast("string")
        )
        == ids
    )


@pytest.mark.parametrize("kind", [LatestResponses, ResponseTableBuilder])
def test_upsert_keeps_highest_message_id_regardless_of_arrival_order(
    spark, workspace, deliver, failing_output, kind
):
    job = kind(workspace)
    first_batch_df = make_messages(
        spark,
        make_message(5, {"UUID": "a", "Prediction": 7}),
        make_message(2, {"uuid": "b", "Prediction": 1}),
    )
    with failing_output("table", after_writing=True):
        job.catch_up(deliver(first_batch_df))
    second_batch = [
        make_message(1, {"UUID": "a", "Prediction": 0}),
        make_message(6, {"UUID": "", "uuid": "b"}),
        make_message(7, "{"),
    ]
    job.catch_up(deliver(make_messages(spark, *second_batch)))
    assert collect_sorted_rows(job.table.read(), "uuid", "prediction") == [
        ("a", 7.0),
        ("b", None),
    ]
    assert collect_column(job.table.fetch(uuid="a"), "prediction") == [7.0]


def test_empty_batch_writes_no_files(spark, workspace, deliver):
    job = LatestResponses(workspace)
    job.catch_up(deliver(make_messages(spark, make_message(1, "ping"))))
    assert job.table.read().inputFiles() == []


@pytest.mark.parametrize("after_writing", [False, True])
def test_replayed_request_is_counted_under_its_latest_prediction(
    spark, workspace, deliver, failing_output, after_writing
):
    def deliver_responses(*rows):
        return deliver(
            make_messages(
                spark,
                *(
                    make_message(n, make_request(uuid, Prediction=p))
                    for n, uuid, p in rows
                ),
            )
        )

    job = PredictionMix(workspace)
    job.catch_up(deliver_responses((2, "a", 1), (3, "b", 2), (4, "c", 2)))
    with failing_output("counts", after_writing):
        job.catch_up(deliver_responses((5, "a", 3), (6, "a", 2), (1, "b", 0)))
    job.compact()
    job.catch_up(deliver_responses((7, "c", None)))
    assert collect_sorted_rows(job.counts()) == [
        (FIRST_DAY, 2.0, 2),
        (FIRST_DAY, None, 1),
    ]


@pytest.mark.parametrize("after_writing", [False, True])
def test_failure_between_count_and_id_writes_does_not_double_count(
    spark, workspace, deliver, failing_output, after_writing
):
    def deliver_responses(*rows):
        return deliver(
            make_messages(
                spark,
                *(
                    make_message(n, make_request(uuid, Prediction=p))
                    for n, uuid, p in rows
                ),
            )
        )

    PredictionMix(workspace).catch_up(deliver_responses((2, "a", None), (3, "b", 2)))
    with failing_output("ids", after_writing):
        PredictionMix(workspace).catch_up(
            deliver_responses((6, "a", 3), (7, "c", 1), (7, "c", 1))
        )
    job = PredictionMix(workspace)
    job.catch_up(deliver_responses((5, "a", 0), (8, "c", 2), (3, "b", 2)))
    assert collect_sorted_rows(job.counts()) == [
        (FIRST_DAY, 2.0, 2),
        (FIRST_DAY, 3.0, 1),
    ]


def test_prediction_distribution_uses_no_python_udfs(spark, workspace, deliver, capsys):
    PredictionMix(workspace).transform(
        deliver(make_messages(spark, make_message(1, make_request("a", Prediction=1))))
    ).explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "Pandas" not in plan and "Python" not in plan


def test_late_requests_are_counted_once_in_their_event_time_window(
    spark, workspace, deliver, failing_output
):
    job = HourlyDemand(workspace)
    newer_request = make_request(
        "b", Timestamp="2024-12-09T05:59:59+05:30", DepDelay=None
    )
    with failing_output("table", after_writing=True):
        job.catch_up(
            deliver(
                make_messages(
                    spark,
                    make_message(1, make_request("a", DepDelay=10)),
                    make_message(2, newer_request),
                )
            )
        )
    job.catch_up(
        deliver(make_messages(spark, make_message(3, make_request("a", DepDelay=20))))
    )
    assert collect_sorted_rows(job.table.read()) == [
        (instant("2024-12-01T10:00"), "QAV", 2, 15.0),
        (instant("2024-12-09T00:00"), "QAV", 1, None),
    ]


def test_running_mean_weights_flights_equally_across_batches(spark, workspace, deliver):
    job = RunningDistances(workspace)
    for miles in ([100.0, 100.0, 100.0, None], [200.0]):
        job.catch_up(
            deliver(
                make_flights(
                    spark, [{"origin": "A", "dest": "B", "distance": m} for m in miles]
                )
            )
        )
    assert collect_sorted_rows(job.table.read()) == [("A", "B", 4, 125.0)]
    assert collect_sorted_rows(distance_table(workspace).read()) == [("A", "B", 125.0)]


def test_on_time_flag_matches_brute_force(spark):
    rng = random.Random(4)

    def make_random_event():
        offset = dt.timedelta(
            seconds=rng.randrange(-300, 300, 5), microseconds=rng.choice([0, 1])
        )
        return rng.choice("abc"), instant("1970-01-01") + offset

    requests = [make_random_event() for _ in range(300)]
    responses = [make_random_event() for _ in range(100)]
    deadline = dt.timedelta(seconds=10)
    expected = [
        (
            uuid,
            sent_at,
            any(u == uuid and sent_at <= t <= sent_at + deadline for u, t in responses),
        )
        for uuid, sent_at in requests
    ]
    responses_df = table(spark, "uuid string, answered_at timestamp", responses)
    flagged_df = with_on_time_flag(
        table(spark, "uuid string, sent_at timestamp", requests), responses_df
    )
    assert sorted(collect_sorted_rows(flagged_df)) == sorted(expected)


@pytest.mark.parametrize("faster", ["requests", "responses"])
def test_overdue_requests_do_not_depend_on_which_topic_is_ahead(
    spark, workspace, deliver, failing_output, faster
):
    requests = [("a", 0), ("b", 0), ("a", 30), ("last", 9_000)]
    responses = [("a", 10), ("b", 10.000001), ("last", 8_999)]
    topics = {
        name: make_messages(
            spark,
            *(
                make_message(n, {"UUID": uuid}, seconds)
                for n, (uuid, seconds) in enumerate(rows, 1)
            ),
        )
        for name, rows in (("requests", requests), ("responses", responses))
    }
    job = DeadlineWatch(workspace)
    with failing_output("flags"):
        job.catch_up(
            *(
                deliver(df.limit(9 if name == faster else 0), name)
                for name, df in topics.items()
            )
        )
    job.catch_up(
        *(
            deliver(df.limit(0 if name == faster else 9), name)
            for name, df in topics.items()
        )
    )
    assert sorted(collect_column(job.overdue(), "msg_id")) == [2, 3, 4]
    assert collect_column(
        job.overdue(as_of=F.lit(instant("2024-12-01T10:00:35"))), "msg_id"
    ) == [2]


def test_deadline_monitor_lists_only_hour_partitions_relevant_to_batch(
    spark, workspace, deliver, monkeypatch
):
    job = DeadlineWatch(workspace)
    listed_paths = []
    original_matching = files.matching

    def process_messages(**topics):
        job.catch_up(
            *(
                deliver(make_messages(spark, *topics.get(name, [])), name)
                for name in ("requests", "responses")
            )
        )

    def spy_matching(session, pattern):
        listed_paths.extend(original_matching(session, pattern))
        return original_matching(session, pattern)

    process_messages(requests=[make_message(1, {"UUID": "old"}, -7_200)])
    process_messages(requests=[make_message(2, {"UUID": "a"}, 14 * 3_600 - 1)])
    with monkeypatch.context() as patch:
        patch.setattr(files, "matching", spy_matching)
        process_messages(responses=[make_message(1, {"UUID": "a"}, 14 * 3_600 + 1)])
    assert sorted(path.rpartition("/")[2][0] for path in listed_paths) == ["1", "2"]
    assert collect_column(job.overdue(), "uuid") == ["old"]


def test_publish_retry_after_commit_marker_failure_does_not_double_count(
    spark, workspace, monkeypatch
):
    def fail_write(*_):
        raise OSError("stopped")

    topic = FolderTopic(spark, workspace.path("topic"))
    job = HourlyDemand(workspace)
    topic.publish(make_messages(spark, make_message(1, make_request("a"))), 0)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "write_text", fail_write)
        topic.publish(make_messages(spark, make_message(2, make_request("b"))), 1)
    job.catch_up(topic.subscribe())
    topic.publish(make_messages(spark, make_message(2, make_request("b"))), 1)
    job.catch_up(topic.subscribe())
    assert collect_column(job.table.read(), "request_count") == [2]


def test_poll_returns_wait_status_until_response_is_stored(spark, workspace, deliver):
    job = LatestResponses(workspace)
    assert collect_sorted_rows(job.poll("a")) == [("a", "WAIT", None, None)]
    job.catch_up(
        deliver(make_messages(spark, make_message(1, '{"UUID": "a", "Prediction": 2}')))
    )
    assert collect_sorted_rows(job.poll("a")) == [
        ("a", "OK", 2.0, '{"UUID": "a", "Prediction": 2}')
    ]
    assert collect_sorted_rows(job.poll("A")) == [("A", "WAIT", None, None)]


def test_distance_cache_refreshes_only_when_table_changes(spark, workspace):
    cache = DistanceCache(workspace)
    assert cache.get() is cache.get()
    load_distances(workspace, distance_lines(spark, ("QAV", "ZEK", 592)))
    assert collect_sorted_rows(cache.get()[0]) == [("QAV", "ZEK", 592.0)]
