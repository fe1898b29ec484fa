import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from aerolag.functions import times, values
from aerolag.functions.flights import delay_class, delay_label, route
from tests.support import instant, table, collect_column

NAN, INF = float("nan"), float("inf")


def assert_function_results(spark, data_type, function, cases):
    df = table(spark, f"value {data_type}", [(given,) for given, _ in cases])
    assert collect_column(df, function(F.col("value"))) == [
        expected for _, expected in cases
    ]


def test_iso_date_parses_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-1-5",
        "2024-01-05 ",
        "2024-01-05\n",
        "2024-01-05T10:00",
        "2024",
        "0000-01-01",
        "",
        None,
    ]
    assert_function_results(
        spark,
        "string",
        times.iso_date,
        [("2024-02-29", dt.date(2024, 2, 29)), *((text, None) for text in invalid)],
    )


def test_timestamp_parsing_respects_offset_and_defaults_to_utc(spark):
    cases = [
        ("2024-12-01T08:16:41.633085", instant("2024-12-01T08:16:41.633085")),
        ("2024-12-01T08:16:41Z", instant("2024-12-01T08:16:41")),
        ("2023-03-27T16:00:00.000-08:00", instant("2023-03-28T00:00:00")),
        ("2024-12-01", instant("2024-12-01T00:00:00")),
        ("2024-12-01T25:00:00", None),
        ("2024-12-01T08:16:41.196224.000Z", None),
        ("08:16:41", None),
        ("now", None),
    ]
    assert_function_results(spark, "string", times.iso_instant, cases)


def test_minute_of_day_handles_all_hhmm_values_up_to_four_digits(spark):
    def to_minutes(hhmm):
        hour, minute = divmod(int(hhmm), 100)
        return (
            1439
            if hour == 24
            else hour * 60 + minute if hour < 24 and minute < 60 else None
        )

    hhmm_values = [
        str(number).zfill(width)
        for width in (1, 2, 3, 4)
        for number in range(10**width)
    ]
    invalid = ["", "12345", "7:05", " 705", "705\n", "-5", "٧٠٥", None]
    assert_function_results(
        spark,
        "string",
        times.minute_of_day,
        [
            *((text, to_minutes(text)) for text in hhmm_values),
            *((text, None) for text in invalid),
        ],
    )


def test_arrival_rolls_over_only_when_earlier_than_departure(spark):
    df = table(
        spark,
        "dep string, arr string",
        [("2330", "110"), ("900", "900"), (None, "110"), ("2400", "2359")],
    )
    departure_ts, arrival_ts = (
        times.scheduled_timestamp(F.lit(dt.date(2024, 4, 6)), F.col(name))
        for name in ("dep", "arr")
    )
    expected = [
        "2024-04-07T01:10",
        "2024-04-06T09:00",
        "2024-04-06T01:10",
        "2024-04-06T23:59",
    ]
    assert collect_column(
        df, times.adjust_overnight_arrival(departure_ts, arrival_ts)
    ) == list(map(instant, expected))


@pytest.mark.parametrize(("monday", "sunday"), [(1, 7), (0, 6)])
def test_day_fields(spark, monday, sunday):
    cases = [
        (dt.date(2024, 12, 29), (29, sunday, 364)),
        (dt.date(2024, 12, 30), (30, monday, 365)),
    ]
    assert_function_results(
        spark,
        "date",
        lambda day: F.array(*times.day_fields(day, monday).values()),
        cases,
    )


def test_date_range_excludes_next_midnight(spark):
    day = dt.date(2024, 12, 20)
    cases = [
        (instant("2024-12-19T23:59:59.999999"), False),
        (instant("2024-12-20T00:00:00"), True),
        (instant("2024-12-20T23:59:59.999999"), True),
        (instant("2024-12-21T00:00:00"), False),
    ]
    assert_function_results(
        spark,
        "timestamp",
        lambda timestamp: times.is_within_date_range(timestamp, day, day),
        cases,
    )


def test_utc_date_and_hour_before_the_epoch(spark):
    timestamp = instant("1969-12-31T23:59:59.5")
    assert_function_results(
        spark, "timestamp", times.utc_date, [(timestamp, dt.date(1969, 12, 31))]
    )
    assert_function_results(
        spark,
        "timestamp",
        times.utc_hour,
        [(timestamp, instant("1969-12-31T23:00:00"))],
    )


@pytest.mark.parametrize(
    "given", ["2024-12-20", "2024-12-20T23:59:59", "2024-12-19T20:00:00-08:00"]
)
def test_parse_day_returns_utc_date(given):
    assert times.parse_day(given) == dt.date(2024, 12, 20)


def test_decimal_number_parses_only_finite_decimal_strings(spark):
    valid = [
        ("5", 5.0),
        (" -3 ", -3.0),
        ("+7.5", 7.5),
        ("1e2", 100.0),
        (".5", 0.5),
        ("5.", 5.0),
    ]
    invalid = ["5,5", "15 min", "NaN", "inf", "1e999", "5d", "0x10", "1_0", "", None]
    assert_function_results(
        spark,
        "string",
        values.decimal_number,
        [*valid, *((text, None) for text in invalid)],
    )


def test_tokenization_ignores_case_and_punctuation(spark):
    cases = [
        ("ÆRLUND Leasing-Trust, No_7", ("ærlund", "leasing", "trust", "no", "7")),
        ("...", ()),
        (None, None),
    ]
    assert_function_results(spark, "string", values.words, cases)


def test_delay_class_lower_bounds_are_inclusive(spark):
    finite = [
        (-15.1, 0.0),
        (-15.0, 1.0),
        (-0.1, 1.0),
        (-0.0, 2.0),
        (0.0, 2.0),
        (29.9, 2.0),
        (30.0, 3.0),
    ]
    assert_function_results(
        spark,
        "double",
        delay_class,
        [*finite, (None, None), (NAN, None), (INF, None), (-INF, None)],
    )


def test_delay_label_is_null_for_unknown_classes(spark):
    cases = [
        (0.0, "Early (15+ Minutes Early)"),
        (3.0, "Very Late (30+ Minutes Late)"),
        (1.5, None),
        (4.0, None),
    ]
    assert_function_results(spark, "double", delay_label, cases)


def test_route_requires_non_null_origin_and_dest(spark):
    df = table(
        spark, "origin string, dest string", [("QAV", "ZEK"), ("QAV", None), ("", "")]
    )
    assert collect_column(df, route()) == ["QAV-ZEK", None, "-"]


def test_deterministic_uuids_are_well_formed_distinct_and_stable(spark):
    column = values.deterministic_uuid(F.col("id").cast("string"))
    ids = collect_column(spark.range(500), column)
    assert len(set(ids)) == 500
    assert all(
        str(uuid.UUID(text)) == text and uuid.UUID(text).variant == uuid.RFC_4122
        for text in ids
    )
    assert collect_column(spark.range(500, numPartitions=3), column) == ids
