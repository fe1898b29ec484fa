"""Request and response message processing for the real-time pipeline."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag import layouts
from aerolag.functions.flights import ROUTE_KEY, delay_label, route
from aerolag.functions.json_records import TEXT, Field, Layout
from aerolag.functions.times import is_within_date_range
from aerolag.functions.values import empty_to_null, first_failure_reason, is_non_empty
from aerolag.operators.keys import latest_per_key
from aerolag.operators.requests import scoring_checks
from aerolag.session import materialize

RESPONSE_ROW_LAYOUT = layouts.RESPONSE_MESSAGE.only(
    "origin",
    "dest",
    "carrier",
    "flight_date",
    "flight_num",
    "dep_delay",
    "distance",
    "route",
    "prediction",
    "requested_at",
)
RESPONSE_TABLE_SCHEMA = (
    "uuid string, origin string, dest string, carrier string, flight_date date, flight_num string, "
    "dep_delay double, distance double, route string, prediction double, timestamp timestamp, position bigint"
)
REJECTED_MESSAGE_SCHEMA = "msg_id bigint, reason string, payload string"

_EMPTY_LAYOUT = Layout()
_ID_FIELD_VARIANTS = (
    Field("UUID", "_upper_id", TEXT),
    Field("uuid", "_lower_id", TEXT),
)


def decode_requests(messages: DataFrame) -> DataFrame:
    """Decode every message, adding ``well_formed``, the request fields and ``route``."""
    return layouts.REQUEST_MESSAGE.decode(messages, "payload").withColumn(
        "route", route()
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode request messages and add ``reason``, which is null for those that can be scored."""
    failure_conditions = {
        "malformed": ~F.col("well_formed"),
        "no_id": ~is_non_empty(F.col("uuid")),
        **scoring_checks(),
    }
    return decode_requests(messages).withColumns(
        {
            "reason": first_failure_reason(failure_conditions),
            "payload": F.col("payload").cast("string"),
        }
    )


def decode_requests_with_id(messages: DataFrame) -> DataFrame:
    """Decode ``uuid`` from request messages, dropping those without a request id."""
    decoded = layouts.REQUEST_MESSAGE.only("uuid").decode(messages, "payload")
    return decoded.filter(is_non_empty(F.col("uuid"))).drop("well_formed")


def decode_responses_with_id(
    messages: DataFrame, layout: Layout = _EMPTY_LAYOUT
) -> DataFrame:
    """Decode the request id (``UUID`` or ``uuid``) and ``layout`` fields, dropping responses without an id."""
    id_columns = [field.column for field in _ID_FIELD_VARIANTS]
    return (
        layout.plus(*_ID_FIELD_VARIANTS)
        .decode(messages, "payload")
        .withColumn(
            "uuid", F.coalesce(*(empty_to_null(F.col(column)) for column in id_columns))
        )
        .filter(F.col("uuid").isNotNull())
        .drop("well_formed", *id_columns)
    )


def get_latest_responses(messages: DataFrame, layout: Layout) -> DataFrame:
    """Return ``uuid``, ``msg_id`` and the ``layout`` fields of the latest response for each request id."""
    responses = decode_responses_with_id(messages, layout).select(
        "uuid", "msg_id", *layout.columns
    )
    return latest_per_key(responses, ["uuid"], "msg_id")


def encode_messages(df: DataFrame, layout: Layout, sequence_column: str) -> DataFrame:
    """Encode rows as messages keyed by request id. ``sequence_column`` orders messages with the same id."""
    return df.select(
        F.col(sequence_column).alias("msg_id"),
        F.col("uuid").cast("binary").alias("msg_key"),
        layout.encode().cast("binary").alias("payload"),
    )


def to_response_rows(responses: DataFrame, version_column: str) -> DataFrame:
    """Select the eleven response table columns, plus ``version_column`` as the row version ``position``."""
    projected = responses.select(
        "uuid", *RESPONSE_ROW_LAYOUT.columns, F.col(version_column).alias("position")
    )
    return projected.withColumnRenamed("requested_at", "timestamp")


def aggregate_by_request_id(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Aggregate the request and response topics into one row per request id.

    Aggregating their union takes a single shuffle and avoids join fan-out on heavily duplicated ids.
    """
    decoded_requests = decode_requests_with_id(requests).select(
        "uuid", F.col("broker_ts").alias("sent_at")
    )
    decoded_responses = decode_responses_with_id(
        responses, layouts.RESPONSE_MESSAGE.only("prediction")
    ).select("uuid", F.col("broker_ts").alias("answered_at"), "msg_id", "prediction")
    return (
        decoded_requests.unionByName(decoded_responses, allowMissingColumns=True)
        .groupBy("uuid")
        .agg(
            F.count("sent_at").alias("request_count"),
            F.count("answered_at").alias("response_count"),
            F.min("sent_at").alias("sent_at"),
            F.min("answered_at").alias("answered_at"),
            F.max_by("prediction", "msg_id").alias("prediction"),
            (F.min("prediction") < F.max("prediction")).alias("conflicting"),
        )
    )


def request_status(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each request's status (``OK`` if it has a response, otherwise ``WAIT``) and latest prediction."""
    request_summary = aggregate_by_request_id(requests, responses).filter(
        F.col("request_count") > 0
    )
    return request_summary.select(
        "uuid",
        F.when(F.col("response_count") > 0, "OK").otherwise("WAIT").alias("status"),
        "prediction",
        delay_label(F.col("prediction")).alias("delay_label"),
    )


def get_results_for_day(responses: DataFrame, day: dt.date) -> DataFrame:
    """Return all responses to requests made on the given UTC day, including replays, with display labels."""
    layout = layouts.RESPONSE_MESSAGE.only(
        "requested_at",
        "carrier",
        "flight_date",
        "origin",
        "dest",
        "distance",
        "dep_delay",
        "prediction",
    )
    return (
        layout.decode(responses, "payload")
        .filter(is_within_date_range(F.col("requested_at"), day, day))
        .select(
            "msg_id",
            *layout.columns,
            delay_label(F.col("prediction")).alias("delay_label")
        )
    )


def frequent_routes(requests: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of the request messages.

    Partial aggregation leaves one count per route in each task, so exact counts cost no more than a sketch.
    """
    routes = (
        layouts.REQUEST.only(*ROUTE_KEY)
        .decode(requests, "payload")
        .dropna(subset=ROUTE_KEY)
    )
    counts = materialize(
        routes.groupBy(ROUTE_KEY).agg(F.count("*").alias("request_estimate"))
    )
    total = counts.agg(F.sum("request_estimate")).scalar()
    return counts.filter(F.col("request_estimate") / total >= min_share)
