"""Date, HHMM time and timestamp helpers. Results are independent of the session and system time zones."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolag.functions.values import all_of

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MINUTE = r"[T ][0-9]{2}:[0-9]{2}"
_TIME = _MINUTE + r":[0-9]{2}(?:\.[0-9]+)?"
_ZONE = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
_CLOCK_DIGITS = r"\A[0-9]{1,4}\z"
_VALID_CLOCK = r"\A(?:(?:[01]?[0-9]|2[0-3])?[0-5][0-9]|24[0-9]{2}|[0-9])\z"
_LAST_MINUTE = 23 * 60 + 59


def iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD string as a date, returning null if it is invalid."""
    return F.when(text.rlike(rf"{_DATE}\z"), text.try_cast("date"))


def iso_instant(text: Column) -> Column:
    """Parse an ISO timestamp (null if invalid). The zone defaults to UTC; seconds or the whole time may be omitted."""
    normalized = (
        F.when(text.rlike(rf"{_DATE}{_TIME}{_ZONE}\z"), text)
        .when(text.rlike(rf"{_DATE}{_TIME}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"{_DATE}\z"), F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(rf"{_DATE}{_MINUTE}\z"), F.concat(text, F.lit(":00Z")))
        .when(
            text.rlike(rf"{_DATE}{_MINUTE}{_ZONE}\z"),
            F.regexp_replace(text, _DATE + _MINUTE, "$0:00"),
        )
    )
    return normalized.try_cast("timestamp")


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def is_within_date_range(
    timestamp: Column, first_day: dt.date | None, last_day: dt.date | None
) -> Column:
    """Check whether a timestamp falls within an inclusive UTC date range. Either bound may be ``None``.

    The timestamp is compared directly with constants to allow predicate pushdown.
    """
    conditions = []
    if first_day:
        conditions.append(
            timestamp >= F.timestamp_seconds(_midnight_seconds(F.lit(first_day)))
        )
    if last_day:
        conditions.append(
            timestamp
            < F.timestamp_seconds(_midnight_seconds(F.lit(last_day)) + SECONDS_PER_DAY)
        )
    return all_of(conditions)


def _midnight_seconds(day: Column) -> Column:
    return F.unix_date(day).cast("long") * SECONDS_PER_DAY


def parse_hhmm(clock: Column) -> Column:
    """Parse one to four ASCII digits as an integer, or return null. The time of day is not validated."""
    return F.when(clock.rlike(_CLOCK_DIGITS), clock.try_cast("int"))


def is_valid_hhmm(clock: Column) -> Column:
    """Check whether a string, zero-padded to HHMM, is a valid time of day or has hour 24. Never returns null."""
    return clock.isNotNull() & clock.rlike(_VALID_CLOCK)


def minute_of_day(clock: Column) -> Column:
    """Convert an HHMM time to minutes since midnight (null if invalid). Hour 24 is clamped to 23:59 of the same day."""
    hhmm = clock.try_cast("int")
    minutes = F.floor(hhmm / 100) * 60 + hhmm % 100
    return F.when(is_valid_hhmm(clock), F.least(minutes, F.lit(_LAST_MINUTE)))


def scheduled_timestamp(day: Column, clock: Column) -> Column:
    """Combine a date and an HHMM time into a timestamp, treating the local time as UTC."""
    return F.timestamp_seconds(_midnight_seconds(day) + minute_of_day(clock) * 60)


def adjust_overnight_arrival(departure: Column, arrival: Column) -> Column:
    """Add one day to the arrival if it is strictly before the departure."""
    next_day = F.timestamp_micros(
        F.unix_micros(arrival) + SECONDS_PER_DAY * MICROS_PER_SECOND
    )
    return F.when(arrival < departure, next_day).otherwise(arrival)


def day_fields(day: Column, monday: int = 1) -> dict[str, Column]:
    """Return the day of month, week and year. Monday is 1 for models and 0 in stored and published requests."""
    return {
        "day_of_month": F.dayofmonth(day),
        "day_of_week": F.weekday(day) + monday,
        "day_of_year": F.dayofyear(day),
    }


def month_day(month: Column, day: Column) -> Column:
    """Format a month and day without padding, such as ``1-5``. The result is null if either is null."""
    return F.concat(month.cast("string"), F.lit("-"), day.cast("string"))


def parse_day(value: str | dt.date) -> dt.date:
    """Parse a job argument, given as an ISO date or timestamp, into a UTC date."""
    timestamp = dt.datetime.fromisoformat(str(value))
    return (timestamp.astimezone(dt.UTC) if timestamp.tzinfo else timestamp).date()
