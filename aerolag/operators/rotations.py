"""Delay propagation across each airplane's daily rotation."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aerolag.functions.flights import VERY_LATE_MINUTES, delay_class
from aerolag.functions.times import parse_hhmm, iso_date
from aerolag.functions.values import all_not_null, is_non_empty
from aerolag.operators.keys import latest_per_key

_ROTATION_KEY = ["tail_num", "flight_date"]


def _rotation_window() -> WindowSpec:
    return Window.partitionBy(*_ROTATION_KEY).orderBy("clock")


def legs_with_inbound(flights: DataFrame) -> DataFrame:
    """Return the latest report for each leg, with the arrival delay of its inbound leg.

    ``inbound_delay`` is null unless the airplane's previous leg that day ended at this leg's origin. Reports
    are first deduplicated by four-digit scheduled departure time, so no window partition exceeds 10,000 rows.
    """
    reports = flights.filter(is_non_empty(F.col("tail_num"))).select(
        "tail_num",
        iso_date(F.col("flight_date")).alias("flight_date"),
        parse_hhmm(F.col("crs_dep_time")).alias("clock"),
        "flight_id",
        "carrier",
        "origin",
        "dest",
        "dep_delay",
        "arr_delay",
    )
    legs = latest_per_key(
        reports.filter(all_not_null("flight_date", "clock")),
        [*_ROTATION_KEY, "clock"],
        "flight_id",
    )
    has_inbound_leg = F.lag("dest").over(_rotation_window()) == F.col("origin")
    return legs.withColumn(
        "inbound_delay",
        F.when(has_inbound_leg, F.lag("arr_delay").over(_rotation_window())),
    )


def inbound_delay_effect(flights: DataFrame) -> DataFrame:
    """Compute the mean departure delay per carrier and inbound delay class."""
    return (
        legs_with_inbound(flights)
        .filter(all_not_null("dep_delay", "inbound_delay"))
        .groupBy("carrier", delay_class(F.col("inbound_delay")).alias("inbound_class"))
        .agg(
            F.count("*").alias("leg_count"), F.avg("dep_delay").alias("mean_dep_delay")
        )
    )


def delay_chains(
    flights: DataFrame, min_delay_minutes: float = VERY_LATE_MINUTES
) -> DataFrame:
    """Find runs of consecutive legs where an airplane both arrived and departed at least ``min_delay_minutes`` late."""
    continues_chain = (F.col("inbound_delay") >= min_delay_minutes) & (
        F.col("dep_delay") >= min_delay_minutes
    )
    starts_chain = ~F.coalesce(continues_chain, F.lit(False))
    first_leg = F.last(
        F.when(starts_chain, F.struct("flight_id", "origin")), ignorenulls=True
    )
    return (
        legs_with_inbound(flights)
        .withColumn("first_leg", first_leg.over(_rotation_window()))
        .filter(continues_chain)
        .groupBy(
            F.col("first_leg.flight_id").alias("first_flight_id"),
            *_ROTATION_KEY,
            F.col("first_leg.origin").alias("first_origin"),
        )
        .agg(
            (F.count("*") + 1).alias("leg_count"),
            F.sum("dep_delay").alias("knock_on_minutes"),
        )
    )
