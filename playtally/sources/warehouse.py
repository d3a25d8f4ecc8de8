"""Batch and streaming reads of the warehouse, validated against the declared schemas."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.dates import date_of, timestamp_ntz_literal, in_date_range
from playtally.periods import DayRange
from playtally.session import run_concurrently
from playtally.sources.schemas import (
    check_columns,
    check_files,
    columns_with_sentinel_checks,
    schema_with_sentinels,
)
from playtally.sources.tables import DIM_DATE, SOURCE_DAY, Table
from playtally.storage.files import Location
from playtally.storage.scratch import stage


@dataclass
class _OpenedTable:
    """A table's DataFrame with all stored columns, and the files still awaiting validation."""

    rows: DataFrame
    unchecked: frozenset[str] = frozenset()


@dataclass(frozen=True)
class Warehouse:
    """Reader for the tables at `location`.

    `location` is a directory with one `<table>.parquet` file or subdirectory per table, a
    comma-separated list of such directories searched in order, or a mapping from table names
    to their names in the session's catalog.
    """

    spark: SparkSession
    location: str | Mapping[str, str]
    loaded_by: datetime | None = None
    _opened: dict[Table, _OpenedTable] = field(
        default_factory=dict, repr=False, compare=False
    )

    def check(self, tables: Iterable[Table]) -> None:
        """List and open `tables` concurrently, so that a job fails fast on invalid inputs."""
        list(run_concurrently(self.spark, self._open, tables))

    def as_of(self, timestamp: datetime) -> Warehouse:
        """Return a point-in-time view that excludes rows loaded after `timestamp`."""
        return replace(self, loaded_by=timestamp)

    def staged(
        self, tables: Iterable[Table], days: DayRange, staging_dir: Location
    ) -> Warehouse:
        """Return a warehouse with `tables` limited to `days`, staged in `staging_dir` for reuse."""

        def stage_table(table: Table) -> tuple[Table, _OpenedTable]:
            df = self.dated(table, days) if table.day_column else self.read(table)
            return table, _OpenedTable(stage(df.select(*table.columns), staging_dir))

        return replace(
            self,
            _opened=self._opened
            | dict(run_concurrently(self.spark, stage_table, tables)),
        )

    def read(self, table: Table, source_days: DayRange | None = None) -> DataFrame:
        """Return the declared columns of `table` after validating every file that will be read.

        If `source_days` is given, date partitions outside it are pruned. Tables that are not
        partitioned by date are returned in full, so the caller must still apply a date filter.
        """
        opened = self._open(table)
        files = [
            file
            for file in opened.unchecked
            if _may_contain_days(file, table, source_days)
        ]
        check_files(self.spark, table, files)
        opened.unchecked = opened.unchecked.difference(files)

        df = opened.rows
        if source_days is not None and SOURCE_DAY in df.columns:
            df = df.filter(in_date_range(date_of(SOURCE_DAY), source_days))
        if self.loaded_by is not None and "loaded_at" in table.columns:
            df = df.filter(F.col("loaded_at") <= timestamp_ntz_literal(self.loaded_by))
        return df.selectExpr(*table.columns)

    def dated(self, table: Table, days: DayRange | None = None) -> DataFrame:
        """Return rows with a non-null date, within `days` if given, adding it as `event_day`."""
        day = date_of(table.day_column)
        df = self.read(table, days if table.stored_under is None else None)
        return df.filter(in_date_range(day, days)).withColumn("event_day", day)

    def calendar(self, days: DayRange | None = None) -> DataFrame:
        """Return the reporting calendar as one `event_day` per row, limited to `days` if given."""
        return self.dated(DIM_DATE, days).select("event_day")

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over the files that arrive in the table's directory."""
        try:
            self._open(table)
        except AnalysisException as error:
            # A feed with no files yet has no schema to validate.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        path = self.path(table)
        if Location(self.spark, path).is_file():
            # The streaming file source accepts a single file only as a glob pattern.
            path = f"{path.rpartition('/')[0]}/{{{table.name}.parquet}}"
        # By default Spark ignores files modified over a week before the newest file it has seen.
        reader = self.spark.readStream.schema(schema_with_sentinels(table)).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path).select(*columns_with_sentinel_checks(table))

    def path(self, table: Table) -> str:
        """Resolve the file or directory path of `table` in a directory-based warehouse."""
        *preferred, fallback = (
            f"{root}/{table.name}.parquet" for root in self.location.split(",")
        )
        return next(
            (path for path in preferred if Location(self.spark, path).exists()),
            fallback,
        )

    def _open(self, table: Table) -> _OpenedTable:
        if table not in self._opened:
            is_path = isinstance(self.location, str)
            source = self.path(table) if is_path else self.location[table.name]
            opened = (
                self._from_folder(source) if is_path else self._from_catalog(source)
            )
            check_columns(table, opened.rows, source)
            self._opened[table] = opened
        return self._opened[table]

    def _from_folder(self, path: str) -> _OpenedTable:
        df = self.spark.read.parquet(path)
        files = df.inputFiles()
        # A single file needs no separate validation, as the table schema was inferred from it.
        return _OpenedTable(df, frozenset(files if len(files) > 1 else ()))

    def _from_catalog(self, name: str) -> _OpenedTable:
        if self.spark.catalog.getTable(name).tableType in ("VIEW", "TEMPORARY"):
            # A view may rename or cast columns, so skip validation of its underlying files.
            return _OpenedTable(self.spark.table(name))
        # The session's cached file listing may predate the latest delivery.
        self.spark.catalog.refreshTable(name)
        df = self.spark.table(name)
        return _OpenedTable(
            df, frozenset(f for f in df.inputFiles() if f.endswith(".parquet"))
        )


def _may_contain_days(file: str, table: Table, days: DayRange | None) -> bool:
    """Return False if the file is in a date partition outside `days`."""
    column_pattern = (
        SOURCE_DAY if table.stored_under else f"{SOURCE_DAY}|{table.day_column}"
    )
    match = re.search(rf"/(?:{column_pattern})=([^/]+)/", file)
    return (
        days is None or match is None or str(days.first) <= match[1] <= str(days.last)
    )
