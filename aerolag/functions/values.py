"""Validation and conversion of untrusted numbers and strings. Validation predicates never return null."""

import functools
import operator
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_WORD = r"[\p{L}\p{N}]+"
_RANDOM_BITS = 53


def all_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.and_, conditions, F.lit(True))


def all_not_null(*columns: str) -> Column:
    return all_of(F.col(column).isNotNull() for column in columns)


def all_finite(*columns: str) -> Column:
    return all_of(is_finite(F.col(column)) for column in columns)


def is_finite(number: Column) -> Column:
    # Spark orders NaN above infinity, so one comparison excludes both.
    return number.isNotNull() & (F.abs(number) < float("inf"))


def is_non_empty(text: Column) -> Column:
    """Check whether a string is neither null nor empty."""
    return text.isNotNull() & (text != "")


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(r"(?U)\S")


def finite_or_null(number: Column) -> Column:
    return F.when(is_finite(number), number)


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def decimal_number(text: Column) -> Column:
    """Parse a decimal string as a finite double (null if invalid). Allows a sign, exponent and surrounding spaces."""
    return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def words(text: Column) -> Column:
    """Tokenize a string into lowercase runs of Unicode letters and digits."""
    return F.transform(F.regexp_extract_all(text, F.lit(_WORD), 0), F.lower)


def first_failure_reason(failure_conditions: Mapping[str, Column]) -> Column:
    """Return the reason for the first failure condition that is true, or null if none is."""
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in failure_conditions.items())
    )


def stack_columns(columns: Mapping[str, Column]) -> Column:
    """Unpivot columns of the same type into one (name, value) row per column."""
    stack_args = (
        arg for name, column in columns.items() for arg in (F.lit(name), column)
    )
    return F.stack(F.lit(len(columns)), *stack_args)


def deterministic_uniform(seed: int, *key: Column | str) -> Column:
    """Hash a seed and key to a uniform value in [0, 1), so task retries produce the same result."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *key), 64 - _RANDOM_BITS
    ) / float(2**_RANDOM_BITS)


def deterministic_uuid(name: Column) -> Column:
    """Hash a name to a well-formed UUID, so retries and replays assign the same ID."""
    uuid_pattern = r"\A(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(F.sha2(name, 256), uuid_pattern, "$1-$2-4$3-a$4-$5")


def checksum(columns: Iterable[str]) -> Column:
    """Aggregate rows into an order-independent checksum for change detection."""
    hash_inputs = [
        expr for column in columns for expr in (F.col(column), F.col(column).isNull())
    ]
    return F.concat_ws(
        ":", F.count("*"), F.sum(F.xxhash64(*hash_inputs).cast("decimal(28,0)"))
    )
