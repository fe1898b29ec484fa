"""Schemas for the service's JSON records, mapping field names to columns and types."""

from aerolag.functions.json_records import (
    BIG_INTEGER,
    DATE,
    DATE_OR_INSTANT,
    INSTANT,
    INTEGER,
    NUMBER,
    NUMBER_OR_NUMERIC_TEXT,
    TEXT,
    Field,
    Layout,
)

DISTANCE = Layout(
    Field("Origin", "origin", TEXT),
    Field("Dest", "dest", TEXT),
    Field("Distance", "distance", NUMBER_OR_NUMERIC_TEXT),
)

FEATURES = Layout(
    Field("ArrDelay", "arr_delay", NUMBER),
    Field("CRSArrTime", "crs_arr_time", INSTANT),
    Field("CRSDepTime", "crs_dep_time", INSTANT),
    Field("Carrier", "carrier", TEXT),
    Field("DayOfMonth", "day_of_month", INTEGER),
    Field("DayOfWeek", "day_of_week", INTEGER),
    Field("DayOfYear", "day_of_year", INTEGER),
    Field("DepDelay", "dep_delay", NUMBER),
    Field("Dest", "dest", TEXT),
    Field("Distance", "distance", NUMBER),
    # Source files encode the date as midnight UTC in a local offset, so the string may show the previous day.
    Field("FlightDate", "flight_date", DATE_OR_INSTANT),
    Field("FlightNum", "flight_num", TEXT),
    Field("Origin", "origin", TEXT),
)

# An enriched prediction request. The day of week is 0-based, starting on Monday.
REQUEST = Layout(
    Field("Timestamp", "requested_at", INSTANT),
    Field("Carrier", "carrier", TEXT),
    Field("DayOfMonth", "day_of_month", INTEGER),
    Field("DayOfWeek", "day_of_week", INTEGER),
    Field("DayOfYear", "day_of_year", INTEGER),
    Field("DepDelay", "dep_delay", NUMBER),
    Field("Dest", "dest", TEXT),
    Field("Distance", "distance", NUMBER),
    Field("FlightDate", "flight_date", DATE),
    Field("FlightNum", "flight_num", TEXT),
    Field("Origin", "origin", TEXT),
)
_PREDICTION_FIELDS = (
    Field("Route", "route", TEXT),
    Field("Prediction", "prediction", NUMBER),
)

# Real-time requests are identified by UUID.
REQUEST_MESSAGE = Layout(Field("UUID", "uuid", TEXT), *REQUEST.fields)
RESPONSE_MESSAGE = REQUEST_MESSAGE.plus(*_PREDICTION_FIELDS)

# Daily batch requests are identified by source kind (task, form or message) and source ID.
QUEUED_REQUEST = Layout(
    Field("SourceKind", "source_kind", TEXT),
    Field("SourceId", "source_id", BIG_INTEGER),
    *REQUEST.fields
)
DAILY_RESULT = QUEUED_REQUEST.plus(*_PREDICTION_FIELDS)
UNSCORABLE_REQUEST = QUEUED_REQUEST.plus(Field("Reason", "reason", TEXT))
ARCHIVED_REQUEST = QUEUED_REQUEST.plus(Field("Payload", "payload", TEXT))
