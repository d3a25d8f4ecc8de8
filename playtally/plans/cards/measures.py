"""Measure types that define how card KPIs are computed.

Each measure type is computed for all cards at once, so adding a card does not add a scan.
Conditions are SQL expressions on the source table's columns.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.dates import date_of, in_date_range
from playtally.functions.text import quote_sql_string
from playtally.operators.exclusion import mark_allowed
from playtally.operators.trailing import (
    count_bits_by_day,
    add_block_window_masks,
    trailing_counts,
)
from playtally.periods import DayRange
from playtally.sources.activity import ACTIVITY_RULES, recent_activity
from playtally.sources.purchases import server_purchases
from playtally.sources.tables import (
    APP_INSTALLS,
    BLOCKLIST,
    PLAYER_LOGINS,
    SERVER_EVENTS,
    Table,
)
from playtally.sources.warehouse import Warehouse

# Represents both monetary sums and counts exactly, so all KPIs can share one value column.
_KPI_VALUE_TYPE = "decimal(28,2)"

M = TypeVar("M", bound="Measure")


@dataclass(frozen=True)
class StagedActivity:
    """One row per `app` and `user_id`, with a `days` bitmask of active days in `window`."""

    rows: DataFrame
    window: DayRange

    def masks_covering(self, days: DayRange) -> DataFrame:
        """Return the rows as a single block of bitmasks.

        Raises ValueError if the staged window does not cover `days`, to avoid a silent undercount.
        """
        if days.first < self.window.first or days.last > self.window.last:
            raise ValueError(
                f"the cards need activity in {days}, but {self.window} is staged"
            )
        return self.rows.withColumn("block_start", F.lit(self.window.first))


@dataclass(frozen=True)
class CardInputs:
    """Inputs for computing cards. Omitted inputs are read directly from the source tables.

    `first_logins` may be any set of logins that includes each account's first per app and platform.
    """

    warehouse: Warehouse
    days: DayRange
    activity: StagedActivity | None = None
    first_logins: DataFrame | None = None


@dataclass(frozen=True)
class CardKpi(Generic[M]):
    """A KPI spec: the card name, the KPI name and the measure that computes it."""

    app_name: str
    kpi: str
    measure: M


class Measure(ABC):
    """Base class for measures, which produce one value per day."""

    @abstractmethod
    def tables(self) -> Sequence[Table]:
        """Return the warehouse tables this measure reads."""

    @classmethod
    @abstractmethod
    def figures(
        cls, inputs: CardInputs, specs: Sequence[CardKpi]
    ) -> Iterator[DataFrame]:
        """Yield (event_day, app_name, kpi, value) DataFrames, one row per spec and day with data."""


@dataclass(frozen=True)
class Total(Measure):
    """Daily sum of `value` over the rows of `table` that match `where`."""

    table: Table
    value: str
    where: str

    def tables(self) -> Sequence[Table]:
        return [self.table]

    @classmethod
    def figures(
        cls, inputs: CardInputs, specs: Sequence[CardKpi[Total]]
    ) -> Iterator[DataFrame]:
        def total_sql(measure: Total) -> str:
            sum_sql = (
                f"sum(coalesce({measure.value}, 0)) FILTER (WHERE {measure.where})"
            )
            return f"CAST({sum_sql} AS {_KPI_VALUE_TYPE})"

        for table in dict.fromkeys(spec.measure.table for spec in specs):
            table_specs = [spec for spec in specs if spec.measure.table == table]
            df = inputs.warehouse.dated(table, inputs.days).filter(
                _any_matches(table_specs)
            )
            yield _explode_kpis(
                df.groupBy("event_day").agg(_pack_kpis(table_specs, total_sql))
            )


@dataclass(frozen=True)
class ActiveUsers(Measure):
    """Count of distinct users active in `app` in the trailing `window` days ending on each day."""

    app: str
    window: int

    def tables(self) -> Sequence[Table]:
        return [rule.table for rule in ACTIVITY_RULES if rule.app == self.app]

    @classmethod
    def figures(
        cls, inputs: CardInputs, specs: Sequence[CardKpi[ActiveUsers]]
    ) -> Iterator[DataFrame]:
        windows = {
            f"users_{spec.measure.window}": spec.measure.window for spec in specs
        }
        input_range = inputs.days.reaching_back(max(windows.values()) - 1)
        if inputs.activity is None:
            apps = {spec.measure.app for spec in specs}
            events = recent_activity(inputs.warehouse, input_range, apps)
            counts = trailing_counts(events, ["app"], "user_id", windows, inputs.days)
        else:
            masks = add_block_window_masks(
                inputs.activity.masks_covering(input_range), windows
            )
            counts = count_bits_by_day(masks, ["app"], windows, inputs.days)
        users = _pack_kpis(
            specs,
            lambda m: f"if(app = {quote_sql_string(m.app)}, users_{m.window}, NULL)",
        )
        yield _explode_kpis(counts.select("event_day", users))


@dataclass(frozen=True)
class Installs(Measure):
    """Daily count of distinct `player` values in the install records that match `where`.

    If `screened` is set, only players that pass the blocklist filter are counted.
    """

    player: str
    where: str
    screened: bool = False

    def tables(self) -> Sequence[Table]:
        return [APP_INSTALLS, BLOCKLIST] if self.screened else [APP_INSTALLS]

    @classmethod
    def figures(
        cls, inputs: CardInputs, specs: Sequence[CardKpi[Installs]]
    ) -> Iterator[DataFrame]:
        installs = inputs.warehouse.dated(APP_INSTALLS, inputs.days).filter(
            _any_matches(specs)
        )
        player_ids = _pack_kpis(
            specs, lambda m: f"CASE WHEN {m.where} THEN string({m.player}) END"
        )
        players = _explode_kpis(installs.select("event_day", player_ids)).distinct()
        apps_using_blocklist = [
            spec.app_name for spec in specs if spec.measure.screened
        ]
        if apps_using_blocklist:
            players = mark_allowed(players, "value", _read_blocked_ids(inputs)).filter(
                F.col("allowed") | ~F.col("app_name").isin(apps_using_blocklist)
            )
        yield _count_rows(players)


@dataclass(frozen=True)
class FirstLogins(Measure):
    """Count of accounts by the date of their first-ever login that matches `where`."""

    where: str

    def tables(self) -> Sequence[Table]:
        return [PLAYER_LOGINS]

    @classmethod
    def figures(
        cls, inputs: CardInputs, specs: Sequence[CardKpi[FirstLogins]]
    ) -> Iterator[DataFrame]:
        # Any earlier login means an account is not new, so the scan can only filter on end date.
        logins = (inputs.first_logins or inputs.warehouse.read(PLAYER_LOGINS)).filter(
            _any_matches(specs)
            & F.col("user_id").isNotNull()
            & (date_of("login_time") <= inputs.days.last)
        )
        first_day = _pack_kpis(
            specs, lambda m: f"date(min(login_time) FILTER (WHERE {m.where}))"
        )
        accounts = _explode_kpis(logins.groupBy("user_id").agg(first_day))
        new_accounts = accounts.filter(in_date_range(F.col("value"), inputs.days))
        yield _count_rows(new_accounts.withColumnRenamed("value", "event_day"))


@dataclass(frozen=True)
class ServerBookings(Measure):
    """Daily sum of valid game server purchases from devices that pass the blocklist filter."""

    def tables(self) -> Sequence[Table]:
        return [SERVER_EVENTS, BLOCKLIST]

    @classmethod
    def figures(
        cls, inputs: CardInputs, specs: Sequence[CardKpi]
    ) -> Iterator[DataFrame]:
        device_totals = (
            server_purchases(inputs.warehouse.dated(SERVER_EVENTS, inputs.days))
            .groupBy("event_day", "device_id")
            .agg(F.sum("amount").alias("amount"))
        )
        allowed_df = mark_allowed(
            device_totals, "device_id", _read_blocked_ids(inputs)
        ).filter("allowed")
        bookings = _pack_kpis(
            specs, lambda _: f"CAST(sum(amount) AS {_KPI_VALUE_TYPE})"
        )
        yield _explode_kpis(allowed_df.groupBy("event_day").agg(bookings))


@dataclass(frozen=True)
class Zero(Measure):
    """A measure with no source data, always reported as 0."""

    def tables(self) -> Sequence[Table]:
        return []

    @classmethod
    def figures(
        cls, inputs: CardInputs, specs: Sequence[CardKpi]
    ) -> Iterator[DataFrame]:
        yield from ()


def _pack_kpis(specs: Sequence[CardKpi[M]], value_sql: Callable[[M], str]) -> Column:
    """Build a `cells` array with one struct per spec, using `value_sql` for each value's SQL."""
    structs = ", ".join(
        f"struct({quote_sql_string(spec.app_name)} AS app_name, '{spec.kpi}' AS kpi, "
        f"{value_sql(spec.measure)} AS value)"
        for spec in specs
    )
    return F.expr(f"array({structs})").alias("cells")


def _explode_kpis(packed_df: DataFrame) -> DataFrame:
    """Explode the `cells` array into one row per struct, dropping null values."""
    return packed_df.selectExpr("* EXCEPT (cells)", "inline(cells)").filter(
        "value IS NOT NULL"
    )


def _any_matches(specs: Sequence[CardKpi]) -> Column:
    conditions = dict.fromkeys(f"({spec.measure.where})" for spec in specs)
    return F.expr(" OR ".join(conditions))


def _count_rows(df: DataFrame) -> DataFrame:
    return df.groupBy("event_day", "app_name", "kpi").agg(F.count("*").alias("value"))


def _read_blocked_ids(inputs: CardInputs) -> DataFrame:
    return inputs.warehouse.read(BLOCKLIST).select("hold_back_id")
