"""Build the player profiles table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.functions.dates import date_of, month_start
from playtally.functions.ids import PLAYER_KEYS
from playtally.functions.masks import bitmask_agg
from playtally.functions.money import to_money
from playtally.functions.nulls import all_not_null
from playtally.sources.tables import (
    APP_INSTALLS,
    BLOCKLIST,
    MOBILE_ACTIVITY,
    PAYMENTS,
    Table,
)
from playtally.sources.warehouse import Warehouse
from playtally.storage.scratch import output_folder
from playtally.storage.versioned import VersionedTable


def player_profiles(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Publish one profile per app and device found in any of the mobile feeds.

    `main_platform` is the platform with the most active days, with ties broken by ascending name.
    """
    warehouse = Warehouse(spark, source)

    def read_player_rows(table: Table) -> DataFrame:
        return warehouse.read(table).filter(all_not_null(*PLAYER_KEYS))

    install_day = F.min(date_of("first_seen")).alias("install_day")
    installs_df = read_player_rows(APP_INSTALLS).groupBy(*PLAYER_KEYS).agg(install_day)
    spend_df = (
        read_player_rows(PAYMENTS)
        .groupBy(*PLAYER_KEYS)
        .agg(F.sum("amount_paid").alias("bookings"))
    )
    blocklist_df = warehouse.read(BLOCKLIST).select("hold_back_id").distinct()
    profiles_df = (
        _summarize_activity(read_player_rows(MOBILE_ACTIVITY))
        .join(installs_df.join(spend_df, PLAYER_KEYS, "full"), PLAYER_KEYS, "full")
        .join(blocklist_df, F.col("synthetic_id") == F.col("hold_back_id"), "left")
        .select(
            *PLAYER_KEYS,
            "install_day",
            "first_active_day",
            "last_active_day",
            F.coalesce("active_days", F.lit(0)).cast("int").alias("active_days"),
            "main_platform",
            to_money("bookings").alias("bookings"),
            F.isnotnull("hold_back_id").alias("blocklisted"),
        )
    )
    table = VersionedTable(output_folder(spark, target))
    table.replace(profiles_df)
    return table.read()


def _summarize_activity(activity_df: DataFrame) -> DataFrame:
    """Compute each player's first and last active day, active day count and main platform.

    Days are pre-aggregated into a bitmask per platform and month, leaving few rows per player.
    """
    date_bound_aggs = [
        F.min("first_active_day").alias("first_active_day"),
        F.max("last_active_day").alias("last_active_day"),
    ]
    platform_days = F.sum(F.bit_count("days")).over(
        Window.partitionBy(*PLAYER_KEYS, "platform")
    )
    sort_key = F.struct(-F.col("platform_days"), "platform")
    return (
        activity_df.groupBy(
            *PLAYER_KEYS, "platform", month_start("event_day").alias("month")
        )
        .agg(
            bitmask_agg(F.dayofmonth("event_day")).alias("days"),
            F.min("event_day").alias("first_active_day"),
            F.max("event_day").alias("last_active_day"),
        )
        .repartition(*PLAYER_KEYS)
        .withColumn("platform_days", platform_days)
        .groupBy(*PLAYER_KEYS, "month")
        .agg(
            *date_bound_aggs,
            F.bit_count(F.bit_or("days")).alias("active_days"),
            F.min(F.when(all_not_null("platform", "platform_days"), sort_key)).alias(
                "main"
            ),
        )
        .groupBy(*PLAYER_KEYS)
        .agg(
            *date_bound_aggs,
            F.sum("active_days").alias("active_days"),
            F.min("main")["platform"].alias("main_platform"),
        )
    )
