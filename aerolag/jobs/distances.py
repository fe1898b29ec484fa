"""Jobs that export, load and refresh the route distance table."""

import logging

from pyspark.sql import DataFrame

from aerolag import layouts
from aerolag.functions.flights import ROUTE_KEY
from aerolag.operators import distances
from aerolag.operators.joins import estimate_table_bytes
from aerolag.operators.requests import filter_accepted, filter_rejected
from aerolag.session import cached, materialize
from aerolag.sources.jsonl import read_jsonl, write_jsonl
from aerolag.sources.tables import AppendLog, KeyedTable
from aerolag.workspace import Workspace

log = logging.getLogger(__name__)


def distance_table(workspace: Workspace) -> KeyedTable:
    path = workspace.path("distances", "table")
    return KeyedTable(workspace.spark, path, layouts.DISTANCE.schema, ROUTE_KEY)


class DistanceCache:
    """Cache of the distance table and its size for long-running jobs, refreshed only when the table changes."""

    def __init__(self, workspace: Workspace) -> None:
        self._table = distance_table(workspace)
        self._measured: dict[tuple[int, int], tuple[DataFrame, int]] = {}

    def get(self) -> tuple[DataFrame, int]:
        """Return the distance DataFrame and its estimated size in bytes."""
        revision = self._table.revision()
        if revision not in self._measured:
            distances_df = materialize(self._table.read())
            self._measured = {
                revision: (distances_df, estimate_table_bytes(distances_df))
            }
        return self._measured[revision]


def distance_quarantine(workspace: Workspace) -> AppendLog:
    schema = "line_no bigint, line_text string, reason string"
    return AppendLog(
        workspace.spark, workspace.path("quarantine", "distance_lines"), schema
    )


def distance_export_path(workspace: Workspace) -> str:
    return workspace.path("distances", "export")


def export_distances(workspace: Workspace, flights_df: DataFrame) -> DataFrame:
    """Overwrite the export of mean route distances and read it back.

    The export is a single file sorted by ascending distance. This is safe because it has one row per route,
    not per flight.
    """
    path = distance_export_path(workspace)
    routes_df = distances.route_distances(flights_df)
    write_jsonl(
        routes_df,
        path,
        layouts.DISTANCE,
        order=["distance", *ROUTE_KEY],
        single_file=True,
    )
    return read_jsonl(workspace.spark, path, layouts.DISTANCE)


def load_distances(
    workspace: Workspace, lines_df: DataFrame, strict: bool = False
) -> int:
    """Upsert the last valid line for each route in a distance file, and return the total number of valid lines.

    Invalid lines are quarantined. In strict mode, they fail the job before anything is written.
    """
    with cached(distances.parse_distance_lines(lines_df)) as parsed_df:
        rejected_df = filter_rejected(parsed_df)
        if strict and (first_rejected := rejected_df.orderBy("line_no").first()):
            raise ValueError(
                f"Line {first_rejected.line_no} of the distance file is bad: {first_rejected.reason}"
            )
        distance_quarantine(workspace).append(rejected_df)
        distance_table(workspace).upsert(distances.get_latest_distances(parsed_df))
        accepted_count = filter_accepted(parsed_df).count()
    log.info("Loaded %d distance lines", accepted_count)
    return accepted_count


def refresh_distances(workspace: Workspace, flights_df: DataFrame) -> DataFrame:
    """Export and upsert distances from flights without deleting rows. Return the table with each route's outcome."""
    table = distance_table(workspace)
    previous_df = table.read()
    updates_df = export_distances(workspace, flights_df).dropna()
    table.upsert(updates_df)
    return distances.diff_distance_refresh(previous_df, updates_df, table.read())
