"""Rebuild and query the materialized summaries that serve the site."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from aerolag.operators import delays, fleets
from aerolag.operators.keys import filter_by_key
from aerolag.sources.files import FolderSeries
from aerolag.workspace import Workspace


@dataclass(frozen=True)
class SiteSummaries:
    """Versioned summary tables for the site.

    Each ``rebuild_*`` method writes a new version of one summary; the previous version is served until it commits.
    Files are sorted by key, so lookups skip most row groups. Unbounded lists are paginated.
    """

    workspace: Workspace

    def rebuild_monthly_totals(self, flights: DataFrame) -> None:
        self._replace(
            "monthly_totals",
            delays.flights_by_month(flights),
            "flight_year",
            "flight_month",
        )

    def monthly_totals(self) -> DataFrame:
        return self._read("monthly_totals").orderBy("flight_year", "flight_month")

    def rebuild_manufacturer_totals(self, airplanes: DataFrame) -> None:
        self._replace(
            "manufacturer_totals", fleets.manufacturer_totals(airplanes), "manufacturer"
        )

    def manufacturer_totals(self) -> DataFrame:
        return self._read("manufacturer_totals")

    def rebuild_histories(self, flights: DataFrame) -> None:
        self._replace(
            "history_pages", fleets.history_pages(flights), "tail_num", "page"
        )

    def history_pages(self) -> DataFrame:
        return self._read("history_pages")

    def histories(self) -> DataFrame:
        return fleets.merge_history_pages(self.history_pages())

    def history(self, tail_num: str) -> DataFrame:
        return filter_by_key(self.histories(), tail_num=tail_num)

    def history_page(self, tail_num: str, page: int) -> DataFrame:
        """Return one page (1-based) of an airplane's history, for histories too large to fetch in full."""
        return filter_by_key(self.history_pages(), tail_num=tail_num, page=page)

    def rebuild_fleets(self, flights: DataFrame) -> None:
        self._replace("fleet_pages", fleets.fleet_pages(flights), "carrier", "page")

    def fleet_pages(self) -> DataFrame:
        return self._read("fleet_pages")

    def fleets(self) -> DataFrame:
        return fleets.merge_fleet_pages(self.fleet_pages())

    def fleet(self, carrier: str) -> DataFrame:
        return filter_by_key(self.fleets(), carrier=carrier)

    def fleet_page(self, carrier: str, page: int) -> DataFrame:
        return filter_by_key(self.fleet_pages(), carrier=carrier, page=page)

    def profile(self, airlines: DataFrame, carrier: str) -> DataFrame:
        return fleets.airline_profiles(
            filter_by_key(airlines, carrier_code=carrier), self.fleet(carrier)
        )

    def _replace(self, name: str, df: DataFrame, *sort_columns: str) -> None:
        self._versions(name).commit(
            df.sortWithinPartitions(*sort_columns).write.mode("overwrite").parquet
        )

    def _read(self, name: str) -> DataFrame:
        if not (latest_path := self._versions(name).latest()):
            raise FileNotFoundError(f"The summary {name} has not been built yet")
        return self.workspace.spark.read.parquet(latest_path)

    def _versions(self, name: str) -> FolderSeries:
        return FolderSeries(self.workspace.spark, self.workspace.path("site", name))
