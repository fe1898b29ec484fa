import datetime as dt
import json

import pytest

from aerolag import layouts
from aerolag.jobs import requests
from aerolag.operators.messages import decode_requests
from aerolag.plans.requests import publish_realtime_requests
from aerolag.plans.requests_sql import ACCEPTED_FORMS
from tests.support import (
    assert_matches_sql,
    make_forms,
    collect_sorted_rows,
    table,
    collect_column,
)

SUBMITTED = [
    {},
    {},
    {"dep_delay": "n/a", "carrier": None},
    {"origin": "ZEK", "dest": "QAV", "flight_date": "tomorrow"},
    {"flight_date": "2024-02-30", "dep_delay": " 5 "},
]


@pytest.fixture
def known(spark):
    return table(spark, layouts.DISTANCE.schema, [("QAV", "ZEK", 592.0)])


def test_published_messages_match_returned_requests(spark, workspace, known):
    returned_df = requests.publish_forms(workspace, make_forms(spark, SUBMITTED), known)
    published_df = decode_requests(requests.request_topic(workspace).read())
    assert sorted(collect_column(returned_df, "form_id")) == [1, 2, 3]
    assert len(set(collect_column(returned_df, "uuid"))) == 3
    assert collect_sorted_rows(
        published_df, *layouts.REQUEST_MESSAGE.columns
    ) == collect_sorted_rows(returned_df, *layouts.REQUEST_MESSAGE.columns)
    assert collect_sorted_rows(
        requests.form_quarantine(workspace).read(),
        "form_id",
        "reason",
        "flight_date",
        "dep_delay",
    ) == [
        (4, "unknown_route", "tomorrow", "5"),
        (5, "bad_date", "2024-02-30", " 5 "),
    ]


def test_payload_has_microsecond_timestamp_and_zero_based_weekday(
    spark, workspace, known
):
    (row,) = requests.publish_forms(workspace, make_forms(spark, [{}]), known).collect()
    assert json.loads(row.payload) == {
        "UUID": row.uuid,
        "Timestamp": "2024-12-01T10:00:00.123456Z",
        "Carrier": "Q7",
        "DayOfMonth": 9,
        "DayOfWeek": 0,
        "DayOfYear": 344,
        "DepDelay": 5.0,
        "Dest": "ZEK",
        "Distance": 592.0,
        "FlightDate": "2024-12-09",
        "Origin": "QAV",
    }


def test_missing_submission_timestamp_is_generated_once(spark, workspace, known):
    before = dt.datetime.now(dt.UTC)
    returned_df = requests.publish_forms(
        workspace, make_forms(spark, [{"submitted_at": None}]), known
    )
    (requested_at,) = collect_column(returned_df, "requested_at")
    assert before <= requested_at <= dt.datetime.now(dt.UTC)
    assert collect_column(
        decode_requests(requests.request_topic(workspace).read()), "requested_at"
    ) == [requested_at]


def test_strict_publishing_fails_on_unknown_route(spark, workspace, known):
    with pytest.raises(ValueError, match="Form 4"):
        requests.publish_forms(
            workspace, make_forms(spark, SUBMITTED), known, strict=True
        )
    assert collect_sorted_rows(requests.request_topic(workspace).read()) == []


def test_enqueue_preserves_pending_requests(spark, workspace, known):
    requests.enqueue_forms(workspace, make_forms(spark, SUBMITTED), known)
    requests.enqueue_forms(workspace, make_forms(spark, [{}], first_id=9), known)
    assert sorted(
        collect_column(requests.request_queue(workspace).read(), "source_id")
    ) == [1, 2, 3, 9]


def test_all_valid_forms_are_published(spark, odd_dir):
    published_df = publish_realtime_requests(spark, odd_dir)
    assert_matches_sql(published_df.drop("uuid", "payload"), odd_dir, ACCEPTED_FORMS)
    columns = ["form_id", *layouts.REQUEST_MESSAGE.columns]
    assert collect_sorted_rows(
        decode_requests(published_df.select("form_id", "payload")), *columns
    ) == collect_sorted_rows(published_df, *columns)
    assert len(set(collect_column(published_df, "uuid"))) == published_df.count()
