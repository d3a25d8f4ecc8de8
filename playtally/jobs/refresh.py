"""Daily KPI table refresh, plus catch-up and backfill jobs for missed runs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import closing
from datetime import date, datetime, timedelta
from itertools import dropwhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.functions.dates import date_of, timestamp_ntz_literal, in_date_range
from playtally.jobs.activity_stage import stage_activity_for_runs
from playtally.jobs.incremental import current_first_logins
from playtally.kpi_table import KpiTable
from playtally.periods import (
    DEFAULT_RUN_TIME,
    HISTORY_START,
    WEEK_DAYS,
    DayRange,
    last_complete_day,
    refresh_days,
    scheduled_run,
)
from playtally.plans.cards.build import build_cards
from playtally.plans.cards.specs import POKER, REELS
from playtally.session import run_concurrently
from playtally.sources.activity import USER_COLUMNS
from playtally.sources.tables import CARD_SOURCES, PLAYER_LOGINS
from playtally.sources.warehouse import Warehouse
from playtally.storage.files import Location
from playtally.storage.scratch import shared_folder, stage

log = logging.getLogger(__name__)

# A refresh deletes all existing rows for these apps. Use `kpi_upsert` to retain history.
APPS_WITHOUT_HISTORY = [POKER.name, REELS.name]

_DEFAULT_LAST_RUN = DEFAULT_RUN_TIME.date()
_DEFAULT_FIRST_RUN = _DEFAULT_LAST_RUN - timedelta(days=WEEK_DAYS - 1)
_DEFAULT_LAST_DAY = last_complete_day(DEFAULT_RUN_TIME)


def daily_kpi_refresh(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    first_seen: str | None = None,
) -> DataFrame:
    """Recompute every card for the last three days and publish them in one commit.

    The commit deletes all rows on or after the first refresh day and all rows for apps in
    `APPS_WITHOUT_HISTORY`. The job is atomic and idempotent.

    `first_seen` is the target path of `first_seen_merge`. If set, the run merges new logins into
    that table and reads first logins from it instead of scanning the full login history.
    """
    warehouse = Warehouse(spark, source)
    warehouse.check(CARD_SOURCES)
    table = KpiTable(warehouse, target)
    logins = (
        current_first_logins(warehouse, Location(spark, first_seen))
        if first_seen
        else None
    )
    with shared_folder(spark).temporary_folder() as work_dir:
        _commit(table, run_time, build_run_cards(warehouse, run_time, work_dir, logins))
    return table.metrics()


def kpi_refresh_catch_up(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    first_run: date = _DEFAULT_FIRST_RUN,
    last_run: date = _DEFAULT_LAST_RUN,
) -> DataFrame:
    """Replay missed daily refreshes in order, using the source data as of each run time.

    Each run commits separately, so an interrupted catch-up resumes at the first run not recorded
    as finished. The result includes `run_day`, the date of the run that wrote each row.
    """
    warehouse = Warehouse(spark, source)
    warehouse.check(CARD_SOURCES)
    table = KpiTable(warehouse, target)
    finished = set(table.finished_runs)
    pending = dropwhile(lambda day: day in finished, DayRange(first_run, last_run))
    run_times = [scheduled_run(day) for day in pending]
    for start in range(0, len(run_times), WEEK_DAYS):
        _replay_runs(table, warehouse, run_times[start : start + WEEK_DAYS])
    return table.rows()


def kpi_backfill(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    first_day: date = HISTORY_START,
    last_day: date = _DEFAULT_LAST_DAY,
) -> DataFrame:
    """Recompute every card for an arbitrary date range and overwrite only that range."""
    days = DayRange(first_day, last_day)
    warehouse = Warehouse(spark, source)
    table = KpiTable(warehouse, target)
    table.replace_where(
        in_date_range(F.col("event_day"), days), build_cards(warehouse, days)
    )
    log.info("backfilled %s to %s in %s", days.first, days.last, table.location.uri)
    return table.metrics()


def build_run_cards(
    warehouse: Warehouse,
    run_time: datetime,
    work_dir: Location,
    first_logins: DataFrame | None = None,
) -> DataFrame:
    """Build the cards for the refresh at `run_time`, staging activity in `work_dir`."""
    activity = stage_activity_for_runs(warehouse, {run_time: F.lit(True)}, work_dir)[
        run_time
    ]
    days = refresh_days(run_time)
    return build_cards(warehouse, days, activity=activity, first_logins=first_logins)


def refresh_delete_condition(run_time: datetime) -> Column:
    """Return a predicate matching the KPI rows deleted by the refresh at `run_time`."""
    is_recent = F.col("event_day") >= refresh_days(run_time).first
    return is_recent | F.col("app_name").isin(APPS_WITHOUT_HISTORY)


def _replay_runs(
    table: KpiTable, warehouse: Warehouse, run_times: Sequence[datetime]
) -> None:
    """Replay runs from a single read of the sources, filtered to rows loaded by each run time.

    Cards do not depend on earlier runs, so they are built concurrently and committed in order.
    """
    days = DayRange(refresh_days(run_times[0]).first, refresh_days(run_times[-1]).last)
    with shared_folder(warehouse.spark).temporary_folder() as work_dir:
        as_of_filters = {
            time: F.col("loaded_at") <= timestamp_ntz_literal(time)
            for time in run_times
        }
        activity = stage_activity_for_runs(warehouse, as_of_filters, work_dir)
        logins = stage(
            _get_candidate_first_logins(warehouse, days, list(as_of_filters.values())),
            work_dir,
        )
        staged_sources = warehouse.staged(
            set(CARD_SOURCES) - set(USER_COLUMNS), days, work_dir
        )

        def build_cards_as_of(time: datetime) -> DataFrame:
            inputs = {
                "activity": activity[time],
                "first_logins": logins.filter(as_of_filters[time]),
            }
            return stage(
                build_cards(staged_sources.as_of(time), refresh_days(time), **inputs),
                work_dir,
            )

        results = run_concurrently(warehouse.spark, build_cards_as_of, run_times)
        with closing(results):
            for run_time, cards in zip(run_times, results, strict=True):
                _commit(table, run_time, cards)


def _get_candidate_first_logins(
    warehouse: Warehouse, days: DayRange, as_of_filters: Sequence[Column]
) -> DataFrame:
    """Return first logins as of each run, for accounts that could be new in any of the runs."""
    return (
        warehouse.read(PLAYER_LOGINS)
        .groupBy(
            "app",
            "user_id",
            "platform",
            sum(is_loaded.cast("int") for is_loaded in as_of_filters),
        )
        .agg(
            F.min("login_time").alias("login_time"),
            F.max("loaded_at").alias("loaded_at"),
        )
        .withColumn(
            "latest", F.max(date_of("login_time")).over(Window.partitionBy("user_id"))
        )
        .filter(F.col("latest") >= days.first)
        .select("app", "user_id", "platform", "login_time", "loaded_at")
    )


def _commit(table: KpiTable, run_time: datetime, cards: DataFrame) -> None:
    table.replace_where(refresh_delete_condition(run_time), cards, run_time.date())
    log.info("committed the run of %s to %s", run_time, table.location.uri)
