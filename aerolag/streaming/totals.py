"""Streaming aggregations. Their state grows with the number of hours, airports and routes, not with row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag import layouts
from aerolag.functions.flights import ROUTE_KEY
from aerolag.functions.times import utc_hour
from aerolag.functions.values import all_not_null
from aerolag.jobs.distances import distance_table
from aerolag.streaming.job import StreamJob
from aerolag.workspace import Workspace


class HourlyDemand(StreamJob):
    """Counts requests per hour and origin airport. Each batch upserts the aggregates that changed."""

    name = "hourly-demand"
    inputs = ("request_messages",)

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        schema = "hour_start timestamp, origin string, request_count bigint, mean_dep_delay double"
        self.table = self.totals_table("table", schema, ["hour_start", "origin"])

    def transform(self, request_messages: DataFrame) -> DataFrame:
        return (
            layouts.REQUEST.only("requested_at", "origin", "dep_delay")
            .decode(request_messages, "payload")
            .filter(all_not_null("requested_at", "origin"))
            .groupBy(utc_hour(F.col("requested_at")).alias("hour_start"), "origin")
            .agg(
                F.count("*").alias("request_count"),
                F.avg("dep_delay").alias("mean_dep_delay"),
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)


class RunningDistances(StreamJob):
    """Maintains the running mean distance per route as flight records arrive.

    Changed routes are upserted into ``table``, with their flight counts, and into the workspace's distance table,
    which is used to enrich requests. No other job may write to the distance table while this job runs.
    """

    name = "route-distances"
    inputs = ("flights",)

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        schema = "origin string, dest string, flight_count bigint, distance double"
        self.table = self.totals_table("table", schema, ROUTE_KEY)

    def transform(self, flights: DataFrame) -> DataFrame:
        return (
            flights.filter(all_not_null(*ROUTE_KEY, "distance"))
            .groupBy(ROUTE_KEY)
            .agg(
                F.count("*").alias("flight_count"), F.avg("distance").alias("distance")
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)
        distance_table(self.workspace).upsert(batch)
