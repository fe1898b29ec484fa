"""Plans for cleaning raw flight reports and analysing delays."""

from pyspark.sql import DataFrame, SparkSession

from aerolag.jobs.legs import leg_table, upsert_flight_reports
from aerolag.operators import delays, fleets, reports, rotations
from aerolag.sources.inputs import read_input
from aerolag.workspace import Workspace


def distinct_flight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate flight reports caused by redelivered batches."""
    return reports.drop_exact_duplicates(read_input(spark, data_dir, "flights"))


def merge_flight_reports(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Upsert all flight reports in batches, keeping the latest row per leg."""
    workspace = Workspace.scratch(spark)
    for batch in reports.split_into_batches(
        read_input(spark, data_dir, "flights"), num_batches
    ):
        upsert_flight_reports(workspace, batch)
    return leg_table(workspace).read()


def flight_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and invalid reports per carrier."""
    return reports.quality_report(read_input(spark, data_dir, "flights"))


def delays_by_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flight count and mean arrival delay per calendar day to show seasonal and holiday effects."""
    return delays.delays_by_calendar_day(read_input(spark, data_dir, "flights"))


def carrier_monthly_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flight counts, delay class counts and mean delays per carrier and month."""
    return delays.carrier_monthly_delays(read_input(spark, data_dir, "flights"))


def worst_routes_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three destinations with the highest share of very late arrivals for each origin."""
    return delays.worst_routes_per_origin(read_input(spark, data_dir, "flights"))


def origin_hourly_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departure delays by origin and scheduled departure hour."""
    return delays.origin_hourly_delays(read_input(spark, data_dir, "flights"))


def airport_trailing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's daily mean departure delay with its trailing 7-day mean to identify disruptions."""
    return delays.airport_trailing_delays(read_input(spark, data_dir, "flights"))


def route_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p50, p90 and p99 arrival delay for each route."""
    return delays.route_delay_quantiles(read_input(spark, data_dir, "flights"))


def inbound_delay_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean departure delay by carrier and the inbound leg's arrival delay class."""
    return rotations.inbound_delay_effect(read_input(spark, data_dir, "flights"))


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace how each long delay propagates through the airplane's later legs on the same day."""
    return rotations.delay_chains(read_input(spark, data_dir, "flights"))


def fleet_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute airplane count, flight count, mean build year and mean arrival delay per carrier and manufacturer."""
    return fleets.fleet_composition(
        read_input(spark, data_dir, "flights"), read_input(spark, data_dir, "airplanes")
    )


def approx_airport_airplanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct airplanes departing each airport, per month and overall."""
    return fleets.airplanes_per_airport(read_input(spark, data_dir, "flights"))
