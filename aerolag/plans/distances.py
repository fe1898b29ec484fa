"""Plans for route distances and route network analysis."""

from pyspark.sql import DataFrame, SparkSession

from aerolag.jobs.distances import (
    distance_table,
    export_distances,
    load_distances,
    refresh_distances,
)
from aerolag.operators import distances, network
from aerolag.sources.inputs import read_input
from aerolag.workspace import Workspace


def export_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the mean flown distance of every directed airport pair, and return the export."""
    return export_distances(
        Workspace.scratch(spark), read_input(spark, data_dir, "flights")
    )


def load_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the published distance file into the keyed table, and return the table."""
    workspace = Workspace.scratch(spark)
    load_distances(workspace, read_input(spark, data_dir, "distance_lines"))
    return distance_table(workspace).read()


def refresh_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert flown distances into the published distances, and return the merge outcome for each route."""
    workspace = Workspace.scratch(spark)
    load_distances(workspace, read_input(spark, data_dir, "distance_lines"))
    return refresh_distances(workspace, read_input(spark, data_dir, "flights"))


def longest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 longest directed routes."""
    return distances.longest_routes(read_input(spark, data_dir, "flights"))


def unknown_route_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested routes with no published distance, with reverse and flown distances as possible fallbacks."""
    return distances.unknown_route_demand(
        read_input(spark, data_dir, "request_forms"),
        distances.published_distances(read_input(spark, data_dir, "distance_lines")),
        read_input(spark, data_dir, "flights"),
    )


def shortest_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest paths between airports over flown routes."""
    return network.shortest_connections(read_input(spark, data_dir, "flights"))


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's traffic-weighted centrality, which indicates how far its delays can propagate."""
    return network.hub_rank(read_input(spark, data_dir, "flights"))
