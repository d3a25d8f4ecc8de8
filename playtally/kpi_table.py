"""The published KPI table, shared by the refresh, catch-up, backfill and upsert jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.sources.tables import APP_DAILY_METRICS
from playtally.sources.warehouse import Warehouse
from playtally.storage.scratch import output_folder
from playtally.storage.versioned import VersionedTable

_FINISHED_RUNS = "finished_runs"


def with_run_day(df: DataFrame, run_day: date | None) -> DataFrame:
    """Add `run_day`: the date of the daily run that wrote the rows, or null if none did."""
    return df.withColumn("run_day", F.lit(run_day).cast("date"))


def apply_delete(condition: Column, df: DataFrame) -> DataFrame:
    """Drop rows matching `condition`. As in SQL DELETE, rows where it is null are retained."""
    return df.filter(~condition.eqNullSafe(True))


class KpiTable:
    """A working copy of the warehouse's `app_daily_metrics`, with an added `run_day` column.

    Reads fall back to the warehouse table until the first commit.
    """

    def __init__(self, warehouse: Warehouse, target: str | None) -> None:
        self._warehouse = warehouse
        self.location = output_folder(warehouse.spark, target)
        self._table = VersionedTable(self.location)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._table.version

    @property
    def finished_runs(self) -> list[date]:
        """The dates of committed daily refreshes that have not been invalidated."""
        return [
            date.fromisoformat(day)
            for day in self._table.progress.get(_FINISHED_RUNS, [])
        ]

    def rows(self) -> DataFrame:
        """Return the current rows."""
        if self._table.exists:
            return self._table.read()
        return with_run_day(self._warehouse.read(APP_DAILY_METRICS), None)

    def metrics(self) -> DataFrame:
        """Return the current rows with only the `app_daily_metrics` columns."""
        return self.rows().drop("run_day")

    def publish(self, df: DataFrame, finished_run: date | None = None) -> None:
        """Overwrite the table with `df` and record `finished_run`, if given, in the same commit.

        A refresh deletes all later days, so later runs are also removed from `finished_runs`.
        """
        progress = {}
        if finished_run is not None:
            runs = [day for day in self.finished_runs if day < finished_run] + [
                finished_run
            ]
            progress[_FINISHED_RUNS] = [day.isoformat() for day in runs]
        self._table.replace(df.hint("rebalance"), progress)

    def replace_where(
        self, condition: Column, cards: DataFrame, run_day: date | None = None
    ) -> None:
        """Delete rows matching `condition` and insert `cards` in one commit."""
        retained = apply_delete(condition, self.rows())
        self.publish(retained.unionByName(with_run_day(cards, run_day)), run_day)
