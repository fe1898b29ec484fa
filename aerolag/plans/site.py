"""Plans for the site's flight pages, listings, searches, charts and airline profiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from aerolag.jobs.site import SiteSummaries
from aerolag.operators import delays, fleets, listings, search, search_log
from aerolag.session import ensure_parallelism
from aerolag.sources.inputs import read_input
from aerolag.workspace import Workspace

EXAMPLE_FLIGHT_SEARCH = {"carrier": "q7", "origin": "qav", "dest": ""}
EXAMPLE_AIRPLANE_SEARCH = {
    "owner_name": "leasing Trust",
    "manufacturer": "veltrane oskarvy",
}


def find_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first leg for each carrier, date and flight number, as shown on the flight page."""
    return listings.get_first_legs(read_input(spark, data_dir, "flights"))


def route_day_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flights for each route and date in departure order."""
    return listings.route_listings(read_input(spark, data_dir, "flights"))


def search_flights_page(
    spark: SparkSession,
    data_dir: str,
    terms: Mapping[str, str | None] = EXAMPLE_FLIGHT_SEARCH,
    start: int = search.FLIGHT_PAGE_SIZE,
) -> DataFrame:
    """Return a page of flight search results with the hit count. Defaults to page two of an example search."""
    return search.search_flights(read_input(spark, data_dir, "flights"), terms, start)


def search_airplanes_page(
    spark: SparkSession,
    data_dir: str,
    terms: Mapping[str, str | None] = EXAMPLE_AIRPLANE_SEARCH,
    start: int = search.AIRPLANE_PAGE_SIZE,
) -> DataFrame:
    """Return a page of keyword matches from the aircraft registry. Defaults to page two of an example search."""
    return search.search_airplanes(
        read_input(spark, data_dir, "airplanes"), terms, start
    )


def answer_flight_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit count and results page for each logged flight search."""
    flights = ensure_parallelism(read_input(spark, data_dir, "flights"))
    return search_log.execute_searches(
        read_input(spark, data_dir, "flight_searches"), flights
    )


def flights_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the monthly flight totals."""
    summaries = SiteSummaries(Workspace.scratch(spark))
    summaries.rebuild_monthly_totals(read_input(spark, data_dir, "flights"))
    return summaries.monthly_totals()


def manufacturer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the number of registered airplanes per manufacturer."""
    summaries = SiteSummaries(Workspace.scratch(spark))
    summaries.rebuild_manufacturer_totals(read_input(spark, data_dir, "airplanes"))
    return summaries.manufacturer_totals()


def flights_per_airplane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return each airplane's full flight history."""
    summaries = SiteSummaries(Workspace.scratch(spark))
    summaries.rebuild_histories(read_input(spark, data_dir, "flights"))
    return summaries.histories()


def airplane_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return each airplane's flight history, paginated to bound row size."""
    summaries = SiteSummaries(Workspace.scratch(spark))
    summaries.rebuild_histories(read_input(spark, data_dir, "flights"))
    return summaries.history_pages()


def carrier_fleet_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return each carrier's tail numbers, paginated to bound row size."""
    summaries = SiteSummaries(Workspace.scratch(spark))
    summaries.rebuild_fleets(read_input(spark, data_dir, "flights"))
    return summaries.fleet_pages()


def carrier_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the tail numbers in each carrier's fleet."""
    summaries = SiteSummaries(Workspace.scratch(spark))
    summaries.rebuild_fleets(read_input(spark, data_dir, "flights"))
    return summaries.fleets()


def carrier_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operating carrier's name and flight count for the airline index page."""
    return fleets.carrier_directory(
        read_input(spark, data_dir, "flights"), read_input(spark, data_dir, "airlines")
    )


def airline_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each airline's description with its fleet."""
    fleets_df = fleets.fleets(read_input(spark, data_dir, "flights"))
    return fleets.airline_profiles(read_input(spark, data_dir, "airlines"), fleets_df)


def weather_delay_histogram(
    spark: SparkSession,
    data_dir: str,
    edges: Sequence[float] = delays.WEATHER_DELAY_EDGES,
) -> DataFrame:
    """Compute a histogram of weather delays using the given bin edges."""
    return delays.delay_histogram(
        read_input(spark, data_dir, "flights"), "weather_delay", edges
    )
