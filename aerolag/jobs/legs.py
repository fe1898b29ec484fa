"""Maintain the latest record per flight leg from duplicate, corrected and late-arriving reports."""

from pyspark.sql import DataFrame

from aerolag.functions.flights import LEG_KEY
from aerolag.operators.reports import has_leg_key
from aerolag.sources.tables import AppendLog, KeyedTable
from aerolag.workspace import Workspace

_LEG_SCHEMA = (
    "carrier string, flight_date string, flight_num string, origin string, dest string, flight_id bigint, "
    "tail_num string, distance double, dep_delay double, arr_delay double"
)


def leg_table(workspace: Workspace) -> KeyedTable:
    return KeyedTable(
        workspace.spark,
        workspace.path("legs"),
        _LEG_SCHEMA,
        LEG_KEY,
        version="flight_id",
        buckets=32,
    )


def report_quarantine(workspace: Workspace) -> AppendLog:
    return AppendLog(
        workspace.spark, workspace.path("quarantine", "flight_reports"), _LEG_SCHEMA
    )


def upsert_flight_reports(workspace: Workspace, reports: DataFrame) -> None:
    """Upsert a batch of flight reports and quarantine those with a missing leg key.

    The record with the highest ``flight_id`` is kept, so the upsert is idempotent and independent of batch order.
    """
    report_quarantine(workspace).append(reports.filter(~has_leg_key()))
    leg_table(workspace).upsert(reports.filter(has_leg_key()))
