"""Search operators for flights and the aircraft registry."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.functions.values import all_of, words
from aerolag.operators.ranking import paginate

# Default page size for each search.
FLIGHT_PAGE_SIZE = 15
AIRPLANE_PAGE_SIZE = 5

# The fields that each search accepts.
FLIGHT_SEARCH_FIELDS = (
    "carrier",
    "flight_date",
    "origin",
    "dest",
    "tail_num",
    "flight_num",
)
AIRPLANE_SEARCH_FIELDS = (
    "tail_num",
    "owner_name",
    "owner_state",
    "manufacturer",
    "model_name",
    "manufacturer_year",
    "serial_number",
    "engine_manufacturer",
    "engine_model",
)

FLIGHT_ORDER = ("flight_date", "dep_time", "carrier", "flight_num", "flight_id")
_FLIGHT_HIT_COLUMNS = (
    "flight_id",
    "carrier",
    "flight_num",
    "origin",
    "dest",
    "flight_date",
    "dep_time",
    "tail_num",
    "air_time",
    "distance",
)


def search_flights(
    flights: DataFrame,
    terms: Mapping[str, str | None],
    start: int = 0,
    size: int = FLIGHT_PAGE_SIZE,
) -> DataFrame:
    """Return one page of flights that exactly match every non-empty term, ignoring case."""
    active_terms = _get_active_terms(terms, FLIGHT_SEARCH_FIELDS)
    hits = flights.filter(
        all_of(_matches_term(column, term) for column, term in active_terms.items())
    )
    return paginate(
        hits.select(*_FLIGHT_HIT_COLUMNS),
        ascending_nulls_last(FLIGHT_ORDER),
        start,
        size,
    )


def search_airplanes(
    airplanes: DataFrame,
    terms: Mapping[str, str | None],
    start: int = 0,
    size: int = AIRPLANE_PAGE_SIZE,
) -> DataFrame:
    """Return one page of airplanes that match at least one word of every non-empty term, sorted by owner."""
    active_terms = _get_active_terms(terms, AIRPLANE_SEARCH_FIELDS)
    conditions = (
        F.arrays_overlap(words(F.col(column)), words(F.lit(term)))
        for column, term in active_terms.items()
    )
    sort_columns = [
        "owner_name",
        *(column for column in AIRPLANE_SEARCH_FIELDS if column != "owner_name"),
    ]
    return paginate(
        airplanes.filter(all_of(conditions)).select(*AIRPLANE_SEARCH_FIELDS),
        ascending_nulls_last(sort_columns),
        start,
        size,
    )


def _matches_term(column: str, term: str) -> Column:
    """Build a case-insensitive equality filter. Numeric and date terms skip lowercasing to allow predicate pushdown."""
    if re.fullmatch("[0-9-]+", term):
        return F.col(column) == term
    return F.lower(column) == F.lower(F.lit(term))


def _get_active_terms(
    terms: Mapping[str, str | None], allowed_fields: Sequence[str]
) -> dict[str, str]:
    if unknown_fields := sorted(set(terms) - set(allowed_fields)):
        raise ValueError(
            f"Cannot search by {', '.join(unknown_fields)}; choose from {', '.join(allowed_fields)}"
        )
    return {column: term for column, term in terms.items() if term}


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return the sort expressions for search results: ascending by code point, nulls last."""
    return [F.asc_nulls_last(column) for column in columns]
