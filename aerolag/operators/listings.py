"""Queries for the site's flight page and route listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.functions.times import parse_hhmm
from aerolag.functions.values import all_not_null
from aerolag.operators.keys import first_per_key, filter_by_key, nulls_last
from aerolag.operators.ranking import with_row_numbers

_FLIGHT_KEY = ["carrier", "flight_date", "flight_num"]
_FLIGHT_DETAIL_COLUMNS = [
    "flight_id",
    "origin",
    "dest",
    "tail_num",
    "air_time",
    "distance",
]
_LISTING_KEY = ["origin", "dest", "flight_date"]
_LISTING_COLUMNS = [
    "flight_id",
    "carrier",
    "flight_num",
    "dep_time",
    "arr_time",
    "tail_num",
    "air_time",
    "distance",
]


def get_first_legs(flights: DataFrame) -> DataFrame:
    """Return the earliest scheduled leg per carrier, date and flight number, breaking ties by lowest ``flight_id``."""
    legs = flights.filter(all_not_null(*_FLIGHT_KEY)).select(
        *_FLIGHT_KEY,
        *_FLIGHT_DETAIL_COLUMNS,
        parse_hhmm(F.col("crs_dep_time")).alias("clock"),
    )
    return first_per_key(
        legs, _FLIGHT_KEY, [*nulls_last(F.col("clock")), F.col("flight_id")]
    ).drop("clock")


def find_flight(
    flights: DataFrame, carrier: str, flight_date: str, flight_num: str
) -> DataFrame:
    return get_first_legs(
        filter_by_key(
            flights, carrier=carrier, flight_date=flight_date, flight_num=flight_num
        )
    )


def route_listings(flights: DataFrame) -> DataFrame:
    """Number the flights of each route and date by actual departure time, and add the listing's flight count."""
    listings = flights.filter(all_not_null(*_LISTING_KEY)).select(
        *_LISTING_KEY, *_LISTING_COLUMNS
    )
    return with_row_numbers(
        listings, _LISTING_KEY, ["dep_time", "arr_time", "flight_id"]
    ).select(
        *_LISTING_KEY,
        F.col("position").alias("list_position"),
        F.col("group_size").alias("flight_count"),
        *_LISTING_COLUMNS,
    )


def route_flights(
    flights: DataFrame, origin: str, dest: str, flight_date: str
) -> DataFrame:
    """Return the sorted listing for one route and date."""
    listing = route_listings(
        filter_by_key(flights, origin=origin, dest=dest, flight_date=flight_date)
    )
    return listing.orderBy("list_position")
