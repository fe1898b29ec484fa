"""Helpers for building small DataFrames and comparing results. All rows and messages are synthetic test data."""

import datetime as dt
import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerolag import layouts
from aerolag.operators.requests import FORM_SCHEMA
from aerolag.sources.topics import MESSAGE_SCHEMA

FLIGHT_SCHEMA = (
    "flight_id bigint, flight_date string, flight_year int, flight_month int, day_of_month int, "
    "day_of_week int, carrier string, flight_num string, tail_num string, origin string, dest string, "
    "crs_dep_time string, crs_arr_time string, dep_time string, arr_time string, air_time double, "
    "distance double, dep_delay double, arr_delay double, weather_delay double"
)


def instant(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def table(spark, schema, rows):
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_flights(spark, rows):
    return table(
        spark,
        FLIGHT_SCHEMA,
        [{"flight_id": flight_id, **row} for flight_id, row in enumerate(rows, 1)],
    )


def make_forms(spark, rows, first_id=1):
    defaults = {
        "submitted_at": instant("2024-12-01T10:00:00.123456"),
        "dep_delay": "5",
        "carrier": "Q7",
        "flight_date": "2024-12-09",
        "origin": "QAV",
        "dest": "ZEK",
    }
    return table(
        spark,
        FORM_SCHEMA,
        [
            {"form_id": form_id, **defaults, **row}
            for form_id, row in enumerate(rows, first_id)
        ],
    )


def make_queued_requests(spark, rows):
    defaults = {
        "source_kind": "task",
        "carrier": "Q7",
        "dep_delay": 5.0,
        "dest": "ZEK",
        "distance": 592.0,
        "flight_date": dt.date(2024, 12, 24),
        "origin": "QAV",
    }
    records = [
        {"source_id": source_id, **defaults, **row}
        for source_id, row in enumerate(rows, 1)
    ]
    return table(spark, layouts.QUEUED_REQUEST.schema, records)


def make_lines(spark, texts):
    return table(spark, "line_no bigint, line_text string", list(enumerate(texts, 1)))


def distance_lines(spark, *routes):
    return make_lines(
        spark,
        [
            json.dumps({"Origin": o, "Dest": d, "Distance": miles})
            for o, d, miles in routes
        ],
    )


def make_request(request_id, **overrides):
    defaults = {
        "UUID": request_id,
        "Timestamp": "2024-12-01T10:00:00.123456",
        "Carrier": "Q7",
        "Origin": "QAV",
        "Dest": "ZEK",
        "FlightDate": "2024-12-09",
        "DepDelay": 5.0,
        "Distance": 592.0,
    }
    return {**defaults, **overrides}


def make_message(msg_id, payload, seconds=0.0):
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    broker_ts = instant("2024-12-01T10:00:00") + dt.timedelta(seconds=seconds)
    return {
        "msg_id": msg_id,
        "broker_ts": broker_ts,
        "payload": None if text is None else text.encode(),
    }


def make_messages(spark, *rows):
    return table(spark, MESSAGE_SCHEMA, rows)


def plain(value):
    """Normalize a value for comparison: convert timestamps to UTC, NaN to a string and nested values to tuples."""
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.UTC)
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value + 0.0
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, list | tuple) else value


def _sort_key(row):
    return [
        f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
    ]


def collect_sorted_rows(df, *columns):
    return sorted(
        map(plain, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def collect_column(df, column):
    return [plain(row[0]) for row in df.select(column).collect()]


def connect(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def sql_rows(data_dir, sql):
    """Run a DuckDB query and return its normalized, sorted rows, interpreting timestamps as UTC."""
    with connect(data_dir) as connection:
        rows = connection.sql(sql).fetchall()
    utc_rows = (
        [v.replace(tzinfo=dt.UTC) if isinstance(v, dt.datetime) else v for v in row]
        for row in rows
    )
    return sorted(map(plain, utc_rows), key=_sort_key)


def assert_matches_sql(df, data_dir, sql):
    with connect(data_dir) as connection:
        assert (
            df.columns == connection.sql(sql).columns
        ), f"Unexpected columns {df.columns}"
    actual = collect_sorted_rows(df)
    expected = sql_rows(data_dir, sql)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == approx_row, f"{actual_row} instead of {expected_row}"


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
