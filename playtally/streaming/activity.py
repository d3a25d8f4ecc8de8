"""Streaming activity jobs: player activity, active user counts and new installs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.dates import date_of
from playtally.functions.ids import PLAYER_KEYS
from playtally.functions.nulls import all_not_null
from playtally.operators.stacking import union_by_name
from playtally.operators.trailing import (
    build_block_masks,
    count_bits_by_day,
    build_window_masks,
)
from playtally.periods import DEFAULT_RUN_TIME, MONTH_DAYS, last_complete_day
from playtally.sources.accounts import ACCOUNT
from playtally.sources.activity import activity_events
from playtally.sources.tables import MOBILE_ACTIVITY, PLAYER_LOGINS
from playtally.sources.warehouse import Warehouse
from playtally.storage.scratch import cached, output_folder
from playtally.storage.versioned import VersionedTable
from playtally.streaming.ledger import KeyedLedger, Ledger
from playtally.streaming.sinks import run_sinks, totals_sink


def stream_activity_union(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Union the three activity streams into a table of active users per app and day.

    The table is written as Parquet to `<target>/activity`, deduplicated by app, day and user.
    """
    warehouse = Warehouse(spark, source)
    output_dir = output_folder(spark, target)
    ledger = Ledger(
        output_dir / "activity", "app string, event_day date, user_id string"
    )
    events = activity_events(lambda table: warehouse.stream(table, files_per_batch))
    sink = events.drop("loaded_at").writeStream.foreachBatch(ledger.record)
    run_sinks(output_dir, every, activity=sink)
    return ledger.read()


def stream_trailing_mau(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Maintain exact daily and trailing 30-day counts of accounts that logged in.

    The ledger stores bitmasks of the days on which each account is already counted, so a login
    increments only the remaining days. The stored table includes future days whose window covers
    a login, but the returned result ends at the last complete day before `run_time`.
    """
    output_dir = output_folder(spark, target)
    windows = {"daily_active_users": 1, "monthly_active_users": MONTH_DAYS}
    metric_schema = ", ".join(f"{name} bigint" for name in windows)
    ledger = Ledger(
        output_dir / "ledger",
        f"app string, user_id bigint, block_start date, {metric_schema}",
        day="block_start",
    )
    totals = VersionedTable(output_dir, f"app string, event_day date, {metric_schema}")

    def compute_deltas(batch_df: DataFrame, batch_id: int) -> DataFrame:
        masks = build_window_masks(
            build_block_masks(batch_df, ACCOUNT), ACCOUNT, windows
        )
        stored_masks = ledger.candidates(masks, ACCOUNT).withColumn(
            "stored", F.lit(True)
        )
        new_bit_exprs = [
            F.expr(f"bit_or({name}) & ~bit_or(if(stored, {name}, 0))").alias(name)
            for name in windows
        ]
        new_masks = (
            union_by_name([masks, stored_masks])
            .groupBy(*ACCOUNT, "block_start")
            .agg(*new_bit_exprs)
            .filter(" OR ".join(f"{name} <> 0" for name in windows))
        )
        return count_bits_by_day(ledger.append(new_masks, batch_id), ["app"], windows)

    logins = Warehouse(spark, source).stream(PLAYER_LOGINS, files_per_batch)
    event_day = date_of("login_time").alias("event_day")
    login_days = logins.filter(all_not_null("user_id", "login_time")).select(
        *ACCOUNT, event_day
    )
    run_sinks(
        output_dir,
        every,
        totals=totals_sink(login_days, totals, ["app", "event_day"], compute_deltas),
    )
    return totals.read().filter(F.col("event_day") <= last_complete_day(run_time))


def stream_first_seen_installs(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily install counts per app, based on each device's first active day.

    A ledger row is appended for each new device and whenever late data gives it an earlier first
    day. Such a correction also decrements the day on which the device was previously counted.
    """
    output_dir = output_folder(spark, target)
    schema = "app string, synthetic_id string, first_day date, counted_on date"
    ledger = KeyedLedger(output_dir / "ledger", schema, PLAYER_KEYS)
    totals = VersionedTable(output_dir, "app string, first_day date, installs bigint")

    def compute_deltas(batch_df: DataFrame, batch_id: int) -> DataFrame:
        with cached(
            batch_df.groupBy(*PLAYER_KEYS).agg(F.min("event_day").alias("event_day"))
        ) as devices:
            updates = ledger.append(
                union_by_name([devices, ledger.candidates(devices)])
                .groupBy(*PLAYER_KEYS)
                .agg(
                    F.min("event_day").alias("first_day"),
                    F.min("first_day").alias("counted_on"),
                )
                .filter("counted_on IS NULL OR first_day < counted_on"),
                batch_id,
            )
        delta_expr = "stack(2, first_day, 1, counted_on, -1) AS (first_day, installs)"
        return updates.selectExpr("app", delta_expr).filter(all_not_null("first_day"))

    activity = Warehouse(spark, source).stream(MOBILE_ACTIVITY, files_per_batch)
    active_days = activity.select(*PLAYER_KEYS, "event_day").filter(
        all_not_null(*PLAYER_KEYS, "event_day")
    )
    sink = totals_sink(
        active_days, totals, ["app", "first_day"], compute_deltas, keep="installs > 0"
    )
    run_sinks(output_dir, every, totals=sink)
    return totals.read()
