"""Route distances from flight records and published distance files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag import layouts
from aerolag.functions.flights import ROUTE_KEY
from aerolag.functions.values import all_not_null, first_failure_reason, is_blank
from aerolag.operators.ranking import top_rows


def route_distances(flights_df: DataFrame) -> DataFrame:
    """Compute the mean distance per directed airport pair. Null airport codes are kept as grouping keys."""
    return flights_df.groupBy(ROUTE_KEY).agg(F.avg("distance").alias("distance"))


def flown_distances(flights_df: DataFrame) -> DataFrame:
    """Compute the mean distance per route, excluding flights with a null airport code or distance."""
    return route_distances(flights_df.filter(all_not_null(*ROUTE_KEY, "distance")))


def longest_routes(flights_df: DataFrame, limit: int = 100) -> DataFrame:
    longest_df = top_rows(
        flown_distances(flights_df), [F.desc("distance"), *ROUTE_KEY], limit
    )
    return longest_df.select(
        F.col("position").alias("route_rank"), *ROUTE_KEY, "distance"
    )


def parse_distance_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate the non-blank lines of a distance file. ``reason`` is null for valid lines."""
    parsed_df = layouts.DISTANCE.decode(
        lines_df.filter(~is_blank(F.col("line_text"))), "line_text"
    )
    reason = first_failure_reason(
        {
            "malformed": ~F.col("well_formed"),
            "no_route": ~all_not_null(*ROUTE_KEY),
            "bad_distance": F.col("distance").isNull(),
        }
    )
    return parsed_df.withColumn("reason", reason).drop("well_formed")


def get_latest_distances(parsed_df: DataFrame) -> DataFrame:
    """Return the distance from the last valid line for each directed route. Reverse routes are never inferred."""
    valid_df = parsed_df.filter(F.col("reason").isNull())
    return valid_df.groupBy(ROUTE_KEY).agg(
        F.max_by("distance", "line_no").alias("distance")
    )


def published_distances(lines_df: DataFrame) -> DataFrame:
    return get_latest_distances(parse_distance_lines(lines_df))


def diff_distance_refresh(
    before_df: DataFrame, updates_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Return the refreshed table with each route's previous distance and upsert outcome."""
    outcome = (
        F.when(F.col("old_distance").isNull(), "inserted")
        .when(F.col("refreshed"), "updated")
        .otherwise("kept")
    )
    return (
        after_df.join(
            before_df.withColumnRenamed("distance", "old_distance"), ROUTE_KEY, "left"
        )
        .join(
            updates_df.select(*ROUTE_KEY, F.lit(True).alias("refreshed")),
            ROUTE_KEY,
            "left",
        )
        .select(*ROUTE_KEY, "distance", "old_distance", outcome.alias("outcome"))
    )


def unknown_route_demand(
    forms_df: DataFrame, distances_df: DataFrame, flights_df: DataFrame
) -> DataFrame:
    """Count requests for routes with no known distance, adding reverse-route and flown distances as candidates.

    Each side is reduced to one row per route before joining to avoid skew from popular routes.
    """
    demand_df = (
        forms_df.filter(all_not_null(*ROUTE_KEY))
        .groupBy(ROUTE_KEY)
        .agg(F.count("*").alias("form_count"))
    )
    reverse_df = distances_df.selectExpr(
        "dest AS origin", "origin AS dest", "distance AS reverse_distance"
    )
    flown_df = flown_distances(flights_df).withColumnRenamed(
        "distance", "flown_distance"
    )
    unmatched_df = demand_df.join(distances_df, ROUTE_KEY, "anti")
    return unmatched_df.join(reverse_df, ROUTE_KEY, "left").join(
        flown_df, ROUTE_KEY, "left"
    )
