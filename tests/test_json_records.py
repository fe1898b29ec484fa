"""Tests for JSON record encoding and decoding. All malformed JSON here is synthetic."""

import json
import random

from aerolag import layouts
from aerolag.functions.json_records import INTEGER, NUMBER, TEXT, Field, Layout
from tests.support import (
    instant,
    make_lines,
    physical_plan,
    plain,
    make_queued_requests,
    collect_sorted_rows,
)

SAMPLE = Layout(
    Field("Name", "name", TEXT),
    Field("Count", "count", INTEGER),
    Field("Size", "size", NUMBER),
)
MALFORMED = (False, None, None, None)


def decode(spark, lines, layout=SAMPLE):
    decoded_df = layout.decode(make_lines(spark, lines), "line_text").orderBy("line_no")
    return [
        plain(row)
        for row in decoded_df.select("well_formed", *layout.columns).collect()
    ]


def test_only_single_complete_object_is_well_formed(spark):
    valid_json = '{"Name": "a"}'
    lines = [
        None,
        "",
        "ping",
        "null",
        "5",
        '"a"',
        valid_json[:-1],
        f"[{valid_json}]",
        "{'Name': 'a'}",
    ]
    lines += [
        valid_json + " x",
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
        valid_json + "]",
        valid_json + ",1]",
        '{"Name": "a", "Count":',
    ]
    lines += [
        f"{valid_json},{valid_json}]",
        f"{valid_json},null] junk",
        valid_json + ',{"_seal": 0}]',
    ]
    assert decode(spark, lines) == [MALFORMED] * len(lines)
    assert decode(spark, ["{}", f" {valid_json}\t"]) == [
        (True, None, None, None),
        (True, "a", None, None),
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    cases = {
        '{"Name": 12, "Count": 1, "Size": 2}': (True, None, 1, 2.0),
        '{"Name": {"Name": "a"}, "Count": [1], "Size": 2.5}': (True, None, None, 2.5),
        '{"Name": "12", "Count": "1", "Size": "2"}': (True, "12", None, None),
        '{"Count": 4294967296, "Size": 1e999, "Name": ""}': (True, "", None, None),
        '{"Count": 1.5, "Size": NaN, "Name": " é\\n"}': (True, " é\n", None, None),
    }
    assert decode(spark, cases) == list(cases.values())


def test_field_names_are_case_sensitive(spark):
    layout = Layout(Field("UUID", "upper", TEXT), Field("uuid", "lower", TEXT))
    assert decode(spark, ['{"uuid": "a", "Uuid": "b"}'], layout) == [(True, None, "a")]


def test_decoding_fuzzed_records_matches_stdlib_json(spark):
    def decode_with_stdlib(line):
        try:
            record = json.loads(line)
        except ValueError:
            return MALFORMED
        if not isinstance(record, dict):
            return MALFORMED
        field_types = {"Name": (str,), "Count": (int,), "Size": (int, float)}
        return (
            True,
            *(
                record[name] if type(record.get(name)) in allowed else None
                for name, allowed in field_types.items()
            ),
        )

    rng = random.Random(3)
    valid_json = '{"Name": "a b", "Count": 12, "Other": {"x": [1, "y"]}, "Size": -2.5}'
    lines = []
    for _ in range(3_000):
        start = rng.randrange(len(valid_json))
        lines.append(
            valid_json[:start]
            + rng.choice(["", *'{}[]":, 1\\x'])
            + valid_json[start + rng.randrange(4) :]
        )
    assert dict(zip(lines, decode(spark, lines))) == {
        line: decode_with_stdlib(line) for line in lines
    }


def test_encode_decode_round_trip(spark):
    layout = layouts.QUEUED_REQUEST
    requests_df = make_queued_requests(
        spark,
        [
            {
                "requested_at": instant("2024-12-20T23:59:59.999999"),
                "flight_num": ' "é"\n',
            },
            {},
        ],
    )
    decoded_df = layout.decode(
        requests_df.select(layout.encode().alias("text")), "text"
    )
    assert collect_sorted_rows(decoded_df, *layout.columns) == collect_sorted_rows(
        requests_df
    )


def test_feature_flight_date_decodes_to_utc_date(spark):
    lines = [
        '{"FlightDate": "2023-03-27T16:00:00.000-08:00"}',
        '{"FlightDate": "2023-03-28"}',
    ]
    days = [
        day.isoformat()
        for _, day in decode(spark, lines, layouts.FEATURES.only("flight_date"))
    ]
    assert days == ["2023-03-28", "2023-03-28"]


def test_filters_do_not_reparse_json(spark):
    raw_df = spark.range(3).selectExpr("string(id) AS text")
    filtered_df = SAMPLE.decode(raw_df, "text").filter(
        "well_formed AND name <> '' AND size > count"
    )
    assert physical_plan(filtered_df).count("from_json") == 1


def test_decodes_timestamps_without_seconds(spark):
    timestamps = ["2024-12-20T10:00", "2024-12-20 10:00Z", "2024-12-20T15:30+05:30"]
    lines = [json.dumps({"Timestamp": timestamp}) for timestamp in timestamps]
    decoded = decode(spark, lines, layouts.REQUEST.only("requested_at"))
    assert decoded == [(True, instant("2024-12-20T10:00"))] * len(timestamps)
