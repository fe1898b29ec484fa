"""Transformations from submitted forms to prediction requests, shared by batch and streaming jobs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag import layouts
from aerolag.functions.flights import ROUTE_KEY, route
from aerolag.functions.times import day_fields, iso_date
from aerolag.functions.values import (
    all_finite,
    all_not_null,
    decimal_number,
    first_failure_reason,
    deterministic_uuid,
)
from aerolag.operators.joins import left_join_lookup

FORM_SCHEMA = (
    "form_id bigint, submitted_at timestamp, dep_delay string, carrier string, flight_date string, "
    "origin string, dest string, flight_num string"
)
REJECTED_FORM_SCHEMA = f"{FORM_SCHEMA}, reason string"

_CAST_COLUMNS = ("dep_delay", "flight_date")


def cast_request_fields(forms: DataFrame) -> DataFrame:
    """Cast the delay and date, preserving the raw user input in ``typed_*`` columns.

    ``requested_at`` is the submission time, falling back to the current timestamp.
    """
    return forms.withColumns(
        {
            **{f"typed_{column}": F.col(column) for column in _CAST_COLUMNS},
            "dep_delay": decimal_number(F.col("dep_delay")),
            "flight_date": iso_date(F.col("flight_date")),
            "requested_at": F.coalesce("submitted_at", F.current_timestamp()),
        }
    )


def with_distance(
    requests: DataFrame, distances: DataFrame, lookup_size_bytes: int | None = None
) -> DataFrame:
    """Add the distance of each request's directed route, or null if it has none."""
    return left_join_lookup(requests, distances, ROUTE_KEY, lookup_size_bytes)


def with_request_id(requests: DataFrame) -> DataFrame:
    """Add a deterministic ``uuid`` that is stable across task retries, restarts and reruns."""
    natural_key = F.concat_ws("@", "form_id", F.unix_micros("submitted_at"))
    return requests.withColumn("uuid", deterministic_uuid(natural_key))


def enrich_requests(
    parsed_forms: DataFrame,
    distances: DataFrame,
    lookup_size_bytes: int | None = None,
    *,
    monday: int = 0,
    checks: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add distance, day fields and route. ``reason`` is null for accepted forms, else the first failed check.

    A form must have a known route and a valid date; ``checks`` maps additional rejection reasons to conditions.
    """
    failure_conditions = {
        "unknown_route": F.col("distance").isNull(),
        "bad_date": F.col("flight_date").isNull(),
        **(checks or {}),
    }
    return with_distance(parsed_forms, distances, lookup_size_bytes).withColumns(
        {
            **day_fields(F.col("flight_date"), monday),
            "route": route(),
            "reason": first_failure_reason(failure_conditions),
        }
    )


def prepare_requests(
    forms: DataFrame, distances: DataFrame, checks: Mapping[str, Column] | None = None
) -> DataFrame:
    """Parse and enrich every form."""
    return enrich_requests(cast_request_fields(forms), distances, checks=checks)


def classifier_checks() -> dict[str, Column]:
    """Return the classifier's rejection conditions for forms with a valid route and date."""
    return {
        "bad_delay": F.col("dep_delay").isNull(),
        "no_carrier": F.col("carrier").isNull(),
    }


def scoring_checks() -> dict[str, Column]:
    """Return the conditions that prevent an enriched request from being scored."""
    has_required_inputs = all_not_null("carrier", *ROUTE_KEY) & all_finite(
        "dep_delay", "distance"
    )
    return {
        "bad_date": F.col("flight_date").isNull(),
        "missing_input": ~has_required_inputs,
    }


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``reason``, which is null for enriched requests that can be scored."""
    return requests.withColumn("reason", first_failure_reason(scoring_checks()))


def filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNotNull())


def filter_scorable(requests: DataFrame) -> DataFrame:
    return filter_accepted(validate_requests(requests))


def get_rejected_forms(prepared: DataFrame) -> DataFrame:
    """Return the rejected forms with their raw input values restored."""
    return filter_rejected(prepared).withColumns(
        {column: F.col(f"typed_{column}") for column in _CAST_COLUMNS}
    )


def to_queue_rows(
    requests: DataFrame, source_kind: str, id_column: str, *extra_columns: str
) -> DataFrame:
    """Project enriched requests to the schema of the daily scoring queue."""
    return requests.select(
        F.lit(source_kind).alias("source_kind"),
        F.col(id_column).alias("source_id"),
        *layouts.REQUEST.columns,
        *extra_columns,
    )
