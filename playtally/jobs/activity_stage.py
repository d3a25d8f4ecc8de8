"""Stage recent activity for all apps so that downstream steps do not rescan the feeds."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.masks import day_mask
from playtally.functions.nulls import all_not_null
from playtally.periods import DEFAULT_RUN_TIME, DayRange, activity_window
from playtally.plans.cards.measures import StagedActivity
from playtally.sources.activity import recent_activity
from playtally.sources.warehouse import Warehouse
from playtally.storage.files import Location
from playtally.storage.scratch import output_folder, stage
from playtally.storage.versioned import VersionedTable


def activity_union(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish the distinct active users per app and day in the run's activity window.

    Activity without an id is kept as one row per app and day with a null `user_id`.
    """
    events_df = recent_activity(Warehouse(spark, source), activity_window(run_time))
    table = VersionedTable(output_folder(spark, target))
    table.replace(events_df.select("app", "event_day", "user_id").distinct())
    return table.read()


def stage_activity_for_runs(
    warehouse: Warehouse, run_filters: Mapping[datetime, Column], staging_dir: Location
) -> dict[datetime, StagedActivity]:
    """Stage the activity for all cards of one or more runs, with one row per app and user.

    `run_filters` maps each run time to a predicate for the rows visible to that run. The feeds are
    scanned once, and each run gets a bitmask column of the user's active days in its window.
    """
    windows = {run_time: activity_window(run_time) for run_time in run_filters}
    col_names = {run_time: f"days_for_{run_time:%Y%m%d}" for run_time in run_filters}
    masks = [
        day_mask(F.when(is_visible, F.col("event_day")), windows[run_time]).alias(
            col_names[run_time]
        )
        for run_time, is_visible in run_filters.items()
    ]
    date_range = DayRange(windows[min(windows)].first, windows[max(windows)].last)
    events_df = recent_activity(warehouse, date_range).filter(all_not_null("user_id"))
    staged_df = stage(events_df.groupBy("app", "user_id").agg(*masks), staging_dir)
    return {
        run_time: StagedActivity(
            staged_df.select(
                "app", "user_id", F.col(col_names[run_time]).alias("days")
            ),
            window,
        )
        for run_time, window in windows.items()
    }
